import os

from rillflow.llm.language import document_languages, identify_language, learn_languages
from rillflow.sources.tables import read_table


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = document_languages(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert sum(r.rejected for r in rows) <= 0.002 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up sentences for the test.
    known = [(i, text, lang) for i in range(5) for text, lang in (
        ("the cat sat on the mat and looked at the birds in the garden", "en"),
        ("der Hund liegt vor der Tür und wartet auf seinen Herrn im Garten", "de"))]
    samples = learn_languages(spark.createDataFrame([*known, (9, None, "fr"), (None, "x", None)], "doc_id INT, text STRING, lang STRING"))
    assert sorted(lang for lang, _ in samples) == ["de", "en"]
    rows = [(1, None), (1, None), (2, ""), (3, "12 34 !!"), (4, "the birds looked at the cat"), (5, "der Herr wartet im Garten " * 20_000), (6, "½ ² Ⅷ")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "id INT, text STRING, score INT")
    out = sorted((r.id, r.lang_pred, r.rejected) for r in identify_language(docs, samples).collect())
    assert out == [(1, "und", True), (1, "und", True), (2, "und", True), (3, "und", True), (4, "en", False), (5, "de", False), (6, "und", True)]
    assert identify_language(docs.limit(0), samples).count() == 0
    assert {r.lang_pred for r in identify_language(docs, []).collect()} == {"und"}
