"""Token ids of texts, encoded word by word with a bounded memory of words already seen."""

from __future__ import annotations

import os
import unicodedata
from array import array

import numpy as np

TOKENIZER_FILE = "word_bpe_49k.json"

#: In UTF-8, what makes the case of ASCII letters matter to the ids: the start of special tokens,
#: and combining accents (U+0300 to U+037F), which compose with some letters in one case only.
CASE_MATTERS = (b"<|", b"\xcc", b"\xcd")
#: Stands for the end of a word.
END = "\x00"

_encoders: dict[tuple, "WordEncoder"] = {}


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that ``TOKENIZER_DIR`` names on this machine."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def word_encoder(path: str | None, id_type: str, special_text: bool = True) -> "WordEncoder":
    """This process's encoder for a tokenizer file, kept so that later tasks find its words."""
    key = (tokenizer_path(path), id_type, special_text)
    if key not in _encoders:
        _encoders[key] = WordEncoder(*key)
    return _encoders[key]


class WordEncoder:
    """Encodes UTF-8 text as packed token ids.

    The tokenizer must drop white space, ignore case and never merge across white space, so a
    text's ids are those of its words, one after the other.  Natural text repeats its words, and a
    dictionary look-up is many times cheaper than byte-pair merging.

    ``id_type`` is an ``array`` type code: "H" packs 16-bit ids and "I" 32-bit ids, little-endian on
    every machine that Spark supports.  ``special_text``: a special token's own string in a text
    stands for that token; otherwise it is ordinary text.
    """

    def __init__(self, path: str, id_type: str, special_text: bool = True, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a process per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_text
        self.id_type = id_type
        self.max_words = max_words
        self.words: dict[bytes, bytes] = {}
        self.endings = {end: self._whole(end) for end in ("", ".", ",")}
        self.merges, self.ends_word = _letter_merges(self.tokenizer)

    def encode(self, text: bytes) -> bytes:
        """The ids of one text, packed as ``id_type``."""
        if not any(mark in text for mark in CASE_MATTERS):
            text = text.lower()  # fewer different words to remember
        words = text.split()
        ids = list(map(self.words.get, words))
        if None in ids:
            if len(self.words) > self.max_words:
                self.words.clear()
            self._learn(list({word for word, found in zip(words, ids, strict=True) if found is None}))
            ids = [self.words[word] if found is None else found for word, found in zip(words, ids, strict=True)]
        return b"".join(ids)

    def _learn(self, words: list[bytes]) -> None:
        """Letters alone are merged for all words at once; other words go through the tokenizer."""
        stems, plain = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            stem = text[:-1] if text[-1] in ".," else text
            if stem.isalpha() and stem == stem.lower() and unicodedata.is_normalized("NFC", stem):
                stems.append(stem)
                plain.append((word, text[len(stem) :]))
            else:
                self.words[word] = self._whole(text)
        if stems:
            ids = self.merges.encode_ordinary(END.join(stems) + END)
            start = 0
            for (word, ending), stop in zip(plain, np.flatnonzero(self.ends_word[ids]).tolist(), strict=True):
                self.words[word] = array(self.id_type, ids[start : stop + 1]).tobytes() + self.endings[ending]
                start = stop + 1

    def _whole(self, text: str) -> bytes:
        return array(self.id_type, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _letter_merges(tokenizer):
    """The tokenizer's merges as an encoding of many words at once, and which ids end a word.

    The tokenizer file writes each byte as a printable character and marks the end of a word with a
    suffix.  Here that suffix is the byte ``END``, which no word of letters holds.
    """
    import tiktoken
    from tokenizers.pre_tokenizers import ByteLevel

    alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
    one_of_each = [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x1000)]
    to_byte = {
        letter: byte
        for code in one_of_each
        for letter, byte in zip(alphabet.pre_tokenize_str(chr(code))[0][0], chr(code).encode(), strict=True)
    }
    suffix = tokenizer.model.end_of_word_suffix
    ranks, ends_word = {}, np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        stem = token.removesuffix(suffix)
        if all(letter in to_byte for letter in stem):
            ends_word[number] = stem != token
            ranks[bytes(to_byte[letter] for letter in stem) + END.encode() * (stem != token)] = number
    return tiktoken.Encoding("letters", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={}), ends_word
