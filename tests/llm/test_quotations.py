import random

from pyspark.sql import functions as F

from rillflow.llm.quotations import link_quotations, passages

# Made-up messages for the test.
MESSAGES = [
    (1, 10, "Shall we meet on Friday?\n\nBring the notes."),
    (2, 20, "> Shall we  meet on friday?\n\nFriday is fine.\n> Bring the notes.\nWhich ones?"),
    (3, 30, ">> shall we meet on Friday?\n> Friday is fine.\n\nSee you then."),
    (4, 40, "Something else\r\nover two lines"),
    (5, 50, "> Something else\n> over two lines\nYes."),
    (6, 60, "> > Something else over two lines\nOnly the deeper quote is known."),
    (7, 5, "> Shall we meet on Friday?\nSent before the message that it quotes."),
    (8, 70, "> Nobody wrote this.\nNo."),
    (9, 80, None), (10, None, "> Yes.\nno time"), (11, 90, ""),
    (12, 95, "> Bring the notes.\n" * 3000 + "Done."),
]


def test_links_and_quotes(spark):
    rows = [*MESSAGES, MESSAGES[0], (None, 1, "no id")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "message_id INT, sent INT, text STRING, reply_to STRING, level INT")
    got = {r.id: (r.conversation, r.reply_to, r.text) for r in link_quotations(df).collect()}
    assert got == {
        1: (1, None, "Shall we meet on Friday?\n\nBring the notes."), 2: (1, 1, "Friday is fine.\n\nWhich ones?"), 3: (1, 2, "See you then."),
        4: (4, None, "Something else\nover two lines"), 5: (4, 4, "Yes."), 6: (4, 4, "Only the deeper quote is known."),
        7: (7, None, "Sent before the message that it quotes."), 8: (8, None, "No."), 9: (9, None, ""), 10: (10, None, "no time"),
        11: (11, None, ""), 12: (12, None, "Done.")}
    assert link_quotations(df.limit(0)).count() == 0


def test_levels_and_threads(spark):
    df = spark.createDataFrame([(1, 1, "Hello", "a"), (2, 2, "> Hello\nHi", "b"), (3, 3, "> Hello\nHey", "a")], "message_id INT, sent INT, text STRING, list STRING")
    assert {r.id: r.reply_to for r in link_quotations(df, thread_col="list").collect()} == {1: None, 2: None, 3: 1}
    one = spark.createDataFrame([(1, "a\n> b\n> >c\n>>> d e\n\n> b2")], "id INT, text STRING")
    assert [(r.level, r.text) for r in passages(one).orderBy("place").collect()] == [(0, "a"), (1, "b"), (2, "c"), (3, "d e"), (1, "b2")]


def test_plan_has_no_python(spark):
    df = spark.createDataFrame(MESSAGES, "message_id INT, sent INT, text STRING").select("*", F.lit(1).alias("x"))
    plan = link_quotations(df)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_a_long_chain_of_replies_is_one_conversation(spark):
    # Messages made up for the test; each quotes the one before it, and the smallest id comes last.
    rows = [(20 - i, i, f"> words {i - 1}\n\nwords {i}") for i in range(20)]
    turns = link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {(r.conversation, r.id, r.reply_to, r.text) for r in turns} == {
        (1, 20 - i, 21 - i if i else None, f"words {i}") for i in range(20)}


def test_a_repeated_passage_is_traced_to_its_latest_writer(spark):
    # Messages made up for the test. The second one sent at 5 has the larger id; the last ones quote a whole message with its greeting.
    rows = [(1, 1, "The plan is ready.\n\nThanks."), (2, 3, "> Thanks.\nAny time."), (5, 5, "Thanks."), (6, 5, "Thanks."), (7, 5, "> Thanks.\nSure."),
            (8, 6, "> Thanks.\nNo problem."), (9, 900, "> Thanks.\nLate."), (10, 901, "> The plan is ready.\n>\n> Thanks.\nGood.")]
    turns = link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r.id: r.reply_to for r in turns} == {1: None, 2: 1, 5: None, 6: None, 7: 1, 8: 5, 9: 5, 10: 1}


def test_random_repeated_passages_match_a_plain_search(spark):
    rng = random.Random(4)
    # Messages made up for the test: each writes or quotes one of a few passages.
    rows = [(i, rng.choice((None, *range(60))), rng.choice("> |".split("|")) + rng.choice("abc")) for i in range(300)]
    want = {}
    for i, sent, text in rows:
        earlier = [(s, -j) for j, s, t in rows if text == "> " + t and None not in (s, sent) and s < sent]
        want[i] = -max(earlier)[1] if earlier else None
    turns = link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r.id: r.reply_to for r in turns} == want
