import hashlib
import os
import random
import re
import sys
import unicodedata

from rillflow.llm.personal_data import KINDS, document_personal_data, find_personal_data, find_spans, plain_spans
from rillflow.sources.tables import read_table


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def simple(text):
    """The patterns as they stand, tried at every character."""
    count = lambda m: len(re.findall("[0-9]", m))
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= count(m) <= 19 and luhn(re.sub("[ -]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= count(m) <= 15)]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m.group())]


def test_plain_spans_match_the_patterns():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "b", "@", ".", "_", "-", "+", " ", "(", "1", "0", "25", "é", "4539578763621486"], k=rng.randrange(30)))
        assert plain_spans(text) == simple(text), text


def test_disguised_finds():
    # Made-up addresses and numbers for the test.
    cases = {
        "mail jo.doe at example dot com now": ("email", "jo.doe at example dot com"),
        "mail jo [at] example [dot] com now": ("email", "jo [at] example [dot] com"),
        "mail jо@exаmple.com now": ("email", "jо@exаmple.com"),
        "call plus one four one five five five five zero one three two today": ("phone", "plus one four one five five five five zero one three two"),
        "host １９２.168.0.1 up": ("ip", "１９２.168.0.1"),
        "card four five three nine 5787 6362 1486": None,
        "look at example. Then dot it": None,
        "we met at noon dot": None,
    }
    for text, want in cases.items():
        found = [(k, text[a:b]) for k, a, b, disguised in find_spans(text) if disguised]
        assert found == ([want] if want else []), text


def test_disguised_finds_match_a_search_of_the_plain_text():
    """Random texts made up for the test are written twice, plain and disguised, noting where each plain character went."""
    rng = random.Random(4)

    def word():
        inner = rng.choices([("a", "a"), ("а", "a"), ("о", "o"), ("7", "7"), ("７", "7"), ("٣", "3"), ("-", "-")], k=rng.randrange(4))
        return [("x", "x"), *inner, ("y", "y")]

    def address():
        at, dots = rng.choice([("@", "@"), ("[at]", "@"), (" (at) ", "@")]), [(".", "."), ("[dot]", "."), (" dot ", "."), ("{ punkt }", ".")]
        return [*word(), at, *word(), *(x for _ in range(rng.randrange(3)) for x in [rng.choice(dots), *word()])]

    def number():
        digits = [[(d, d), (chr(ord("０") + int(d)), d)] for d in "".join(rng.choices("0129", k=rng.randrange(7, 18)))]
        return [("+", "+"), *(rng.choice(d) for d in digits)]

    disguised = 0
    for _ in range(3000):
        pieces = [x for _ in range(rng.randrange(1, 5)) for x in [*rng.choice([address, number, word])(), ("; ", "; ")]]
        text, plain, start, end = "", "", [], []
        for written, meant in pieces:
            for i in range(len(meant)):
                start.append(len(text) + i)
                end.append(len(text) + (i + 1 if i + 1 < len(meant) else len(written)))
            text, plain = text + written, plain + meant
        base = set(simple(text))
        want = {(k, start[a], end[b - 1]) for k, a, b in simple(plain)} - base
        found = find_spans(text)
        assert {x[:3] for x in found if not x[3]} == base, text
        assert {x[:3] for x in found if x[3]} == want, text
        disguised += len(want)
    assert disguised > 1000


def test_a_disguised_find_stays_beside_the_plain_part_of_it():
    # Made-up addresses for the test, each with one Cyrillic letter.
    assert find_spans("jоhn@example.com") == [("email", 0, 16, True), ("email", 2, 16, False)]
    assert find_spans("to john@example.cоm") == [("email", 3, 17, False), ("email", 3, 19, True)]
    assert find_spans("john@example.com оn") == [("email", 0, 16, False)]


def test_digits_of_every_script():
    # A made-up address and number for the test.
    for zero in (chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.decimal(chr(c), None) == 0):
        for kind, text in (("ip", "192.168.0.1"), ("phone", "+1 415 555 0132")):
            written = re.sub("[0-9]", lambda m: chr(ord(zero) + int(m.group())), text)
            assert find_spans(written) == [(kind, 0, len(text), True)], written


def test_odd_rows_and_long_text(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "a" * 2_000_000 + " x@y.zz"), (4, "1" * 500_000), (5, "a@b.cc " * 1000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id INT, text STRING, spans STRING")
    got = sorted((r.doc_id, len(r.spans)) for r in find_personal_data(docs).collect())
    assert got == [(1, 0), (1, 0), (2, 0), (3, 1), (4, 0), (5, 1000)]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    for row in document_personal_data(spark, folder).collect():
        want = simple(texts[row.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in KINDS] == [sum(x[0] == k for x in want) for k in KINDS]
        assert row.spans == joined  # nothing in this table is disguised
