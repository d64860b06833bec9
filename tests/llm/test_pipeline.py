from collections import Counter

import corpus_pipeline
from tally.llm.corpus import documents


def test_stages_keep_clean_documents_and_their_columns(spark, small_dir):
    docs = documents(spark, small_dir)
    originals = {r.doc_id: r for r in docs.collect()}
    *filters, (_, mix), (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert all(originals[r.doc_id] == r for r in rows) and len(rows) > 0.75 * docs.count()
        docs = spark.createDataFrame(rows, docs.schema)
    assert len({r.text for r in rows}) == len(rows)
    mixed = mix(spark, docs, small_dir)
    assert mixed.columns == docs.columns
    times = Counter(r.doc_id for r in mixed.collect())
    packed = pack(spark, mixed, small_dir).where("piece = 0").collect()
    assert Counter(r.doc_id for r in packed) == times and max(times.values()) == 2


def test_a_whole_run_places_every_piece(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert rows and len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_odd_documents(spark, small_dir):
    schema = documents(spark, small_dir).schema
    rows = [(1, None, None, None, None), (None, "the dog", "en", "a", 7), (None, "the dog", "en", "a", 7), (3, "", "en", None, 0)]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES:
            docs = spark.createDataFrame((out := stage(spark, docs, small_dir)).collect(), out.schema)
