"""Finding personal data in texts, also where it is disguised.

The plain patterns run on the text as it is. Then the text is rewritten without disguises:
look-alike letters and digits of other scripts, spelled-out digits, and "at" and "dot" in place of
signs. The same patterns run on the rewritten text, and what they find there is mapped back to the
characters of the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.words import row_slices
from rillflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_card(found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and luhn(digits)


# Kind, pattern, characters with which a match can begin inside a longer run, and the test a match
# must pass. A run that fails at its first character fails at all later ones, so the search skips them.
_MAIL = "A-Za-z0-9._%+-"
RULES: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": (rf"[{_MAIL}]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", rf"(?<![{_MAIL}])", lambda m: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", r"(?<![0-9])", lambda m: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", "", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}
_COMPILED = {kind: (re.compile(p), re.compile(guard + p), test) for kind, (p, guard, test) in RULES.items()}
_DIGIT = re.compile("[0-9]")


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each kind that don't overlap within the kind, by kind and start."""
    has_digit = _DIGIT.search(text)
    found = []
    for kind, (anywhere, at_run, test) in _COMPILED.items():
        if not ("@" in text if kind == "email" else has_digit):
            continue
        at = 0
        while match := (at and anywhere.match(text, at)) or at_run.search(text, at):
            at = match.end()
            if test(match.group()):
                found.append((kind, match.start(), at))
    return found


# Letters of other scripts that look like the Latin ones below them.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
                       "aeopcyxijsdhlABEKMHOPCTXIJSABEZHIKMNOPTYXo"))
# Digit names, from zero to nine, of the languages looked at.
DIGIT_NAMES = {name: str(i % 10) for names in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for i, name in enumerate(names.split())}
_NAME = "(?:" + "|".join(sorted(DIGIT_NAMES, key=len, reverse=True)) + ")"
_OPEN, _CLOSE = r"[\x20]?[\[({<][\x20]?", r"[\x20]?[\])}>][\x20]?"
_DOT = rf"(?:{_OPEN}(?:dot|punkt|point|punto){_CLOSE}|\x20dot\x20)"
# Characters of other scripts that stand for a Latin letter, a sign or a digit.
_FOREIGN = rf"[{''.join(LOOK_ALIKES)}！-～]|[^\D0-9]"
# Each disguise is only undone where what surrounds it makes it one: "at" needs a disguised dot or
# brackets, and digit names need company.
DISGUISES = re.compile(
    rf"(?P<at>(?<=[A-Za-z0-9]){_OPEN}(?:at|arroba){_CLOSE}(?=[A-Za-z0-9])|(?<=[A-Za-z0-9])\x20at\x20(?=[A-Za-z0-9-]{{1,63}}{_DOT}[A-Za-z]))"
    rf"|(?P<dot>(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9]))"
    rf"|(?P<digits>(?:\bplus[\x20-])?\b{_NAME}(?:[\x20-]{_NAME}){{6,}}\b)"
    rf"|(?P<letter>{_FOREIGN})", re.IGNORECASE)
# Without any of these there is nothing to undo.
_HINT = re.compile(rf"[\[({{<]\x20?(?:at|arroba|dot|punkt|point|punto)\b|\x20dot\x20|{_FOREIGN}|\b{_NAME}[\x20-]{_NAME}[\x20-]{_NAME}\b", re.IGNORECASE)


def _undone(match: re.Match) -> str:
    found, kind = match.group(), match.lastgroup
    if kind == "digits":
        names = re.split("[ -]", found.lower())
        return "".join("+" if n == "plus" else DIGIT_NAMES[n] for n in names)
    if kind == "letter":
        return LOOK_ALIKES.get(found) or unicodedata.normalize("NFKC", found)[:1] if not found.isdecimal() else str(unicodedata.decimal(found))
    return "@" if kind == "at" else "."


def undisguise(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and where each rewritten piece is: its start and end there, then in
    the original."""
    out, pieces, at, size = [], [], 0, 0
    for match in DISGUISES.finditer(text):
        new = _undone(match)
        size += match.start() - at
        out += [text[at:match.start()], new]
        pieces.append((size, size + len(new), match.start(), match.end()))
        at, size = match.end(), size + len(new)
    return "".join(out) + text[at:], pieces


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """What only shows in the rewritten text, as spans of the original."""
    if not _HINT.search(text):
        return []
    rewritten, pieces = undisguise(text)
    if not pieces:
        return []
    starts = [p[0] for p in pieces]

    def back(place: int, end: bool) -> int:
        i = bisect_right(starts, place - end) - 1
        if i < 0:
            return place
        _, stop, source, source_end = pieces[i]
        if place - end < stop:  # inside a rewritten piece: all of it belongs to the span
            return source_end if end else source
        return source_end + place - stop

    found = []
    for kind, a, b in plain_spans(rewritten):
        i = bisect_right(starts, b - 1) - 1
        if i >= 0 and pieces[i][1] > a:  # holds a rewritten piece
            found.append((kind, back(a, False), back(b, True)))
    return found


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was disguised. Plain finds always stay; a disguised one that
    reaches further than a plain one is given besides it."""
    plain = plain_spans(text)
    known = set(plain)
    more = [s for s in disguised_spans(text) if s not in known]
    return sorted([*((*s, False) for s in plain), *((*s, True) for s in more)], key=lambda s: (KINDS.index(s[0]), s[1]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))


def _find(text_at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, text_at):
            spans = [[dict(zip(("kind", "start", "end", "disguised"), s)) for s in find_spans(t or "")]
                     for t in batch.column(text_at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, _SPANS)], names=names)
    return run


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``spans``: kind, start, end (in characters, end exclusive) and whether it was disguised.

    Whole texts are searched. A null or empty text has no spans. A column named ``spans`` is replaced;
    all others, and repeated rows, stay as they are.
    """
    docs = docs.drop("spans")
    item = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())])
    schema = T.StructType([*docs.schema, T.StructField("spans", T.ArrayType(item))])
    return docs.mapInArrow(_find(docs.columns.index(text_col), schema.names), schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: plain finds of each kind, a digest of their places, and all places with the disguised ones."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
