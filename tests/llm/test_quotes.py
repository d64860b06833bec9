from tally.llm.quotes import conversations, earlier_writers, thread_places

# messages made up for the test
MESSAGES = [
    (1, "Shall we meet?\n\nI am free on Monday."),
    (2, "Monday is fine.\n\n> shall  we MEET?\n>\n> I am free on Monday."),
    (3, "> Monday is fine.\n>\n> > Shall we meet?\n\nAt nine then."),
    (4, "On the first point: no.\n>> Shall we meet?\nRest follows."),
    (5, "An unrelated note."),
    (6, ">Nothing that anybody wrote\nReally?"),
    (7, None),
    (8, ""),
    (9, "Monday is fine."),
    (10, "> Monday is fine.\nGood."),
]


def threads(rows):
    return {r.message_id: (r.conversation_id, r.turn, r.reply_to) for r in rows}


def test_replies_find_what_they_quote(spark):
    frame = spark.createDataFrame([(*m, "x") for m in MESSAGES + [(None, "lost"), MESSAGES[0]]], "message_id long, text string, level string")
    rows = conversations(frame).collect()
    assert len(rows) == len(MESSAGES)
    assert threads(rows) == {
        1: (1, 0, None),
        2: (1, 1, 1),
        3: (1, 2, 2),
        4: (1, 1, 1),
        5: (5, 0, None),
        6: (6, 0, None),
        7: (7, 0, None),
        8: (8, 0, None),
        9: (9, 0, None),
        10: (9, 1, 9),
    }
    texts = {r.message_id: r.text for r in rows}
    assert texts[1] == MESSAGES[0][1] and texts[2] == "Monday is fine." and texts[3] == "At nine then."
    assert texts[4].split() == "On the first point: no. Rest follows.".split() and texts[7] == texts[8] == ""


def test_repeated_texts_lead_to_the_message_answered(spark):
    # messages made up for the test
    messages = [
        (1, "Hello."),
        (2, "Where is the key?\n\nThank you."),
        (3, "Is the shop open?\n\nThank you."),
        (4, "Under the mat.\n\n> Where is the key?\n>\n> Thank you."),
        (5, "Thank you.\n\n> Under the mat.\n>\n> > Where is the key?\n> >\n> > Thank you."),
        (6, "Until six.\n\n> Thank you.\n>\n> Is the shop open?"),
        (7, "Thank you.\n\n> Until six."),
        (8, "Welcome.\n\n> Thank you.\n>\n> > Under the mat."),
        (9, "Any time.\n\n> Thank you.\n>\n> > Until six."),
        (10, "Hello."),
        (11, "Who is there?\n\n> Hello."),
    ]
    frame = spark.createDataFrame(messages, "message_id long, text string")
    replies = {r.message_id: r.reply_to for r in conversations(frame).collect()}
    assert replies == {1: None, 2: None, 3: None, 4: 2, 5: 4, 6: 3, 7: 6, 8: 5, 9: 7, 10: None, 11: 10}


def test_parts_of_a_passage_are_found(spark):
    # messages made up for the test
    messages = [
        (1, "The boat leaves at\nnine from the old pier. Bring\nwarm clothes. Lunch is on board."),
        (2, "> The boat leaves at\nNot at ten?\n> nine from the old pier. Bring\nIs there parking?"),
        (3, "> Bring warm\n> clothes.\nI will."),
        (4, "> Is there parking?\nYes."),
        (5, "> Bring warm hats.\nWho said so?"),
    ]
    frame = spark.createDataFrame(messages, "message_id long, text string")
    assert {r.message_id: r.reply_to for r in conversations(frame).collect()} == {1: None, 2: 1, 3: 1, 4: 2, 5: None}


def test_earlier_writers_across_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = session.range(1000).selectExpr("'k' AS key", "id AS message_id")
    quoted, written = rows.where("message_id % 3 > 0"), rows.where("message_id % 30 = 6 OR message_id = 7")
    writers = [i for i in range(1000) if i % 30 == 6 or i == 7]
    expected = {i: (6, max(w for w in writers if w < i)) for i in range(7, 1000) if i % 3}
    found = earlier_writers(quoted, written).collect()
    assert {r.message_id: (r.first_writer, r.writer) for r in found} == expected


def test_long_threads_take_few_rounds(spark):
    replies = spark.range(200).selectExpr("id AS message_id", "nullif(id, 0) - 1 AS reply_to")
    assert {tuple(r) for r in thread_places(replies).collect()} == {(i, 0, i) for i in range(200)}


def test_a_line_of_countless_marks(spark):
    # messages made up for the test
    messages = [(1, "Hello there."), (2, ">" * 100_000 + " deep\n" + "short line\n" * 1000 + "> Hello there.")]
    found = {r.message_id: r.reply_to for r in conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert found == {1: None, 2: 1}


def test_an_empty_table(spark):
    assert conversations(spark.createDataFrame([], "message_id long, text string")).collect() == []
