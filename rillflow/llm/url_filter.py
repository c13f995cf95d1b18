"""Judging web addresses by host rules and patterns.

Rules are patterns in the notation of common block lists: ``||`` at the start stands for a host and its
subdomains, ``*`` for any characters and ``^`` for a sign that is neither letter nor digit, or the end.
Each rule is filed under one word that an address must have to fit it, the one found in the fewest
addresses. An address looks up its own words, and only the rules found there run their regular
expression, so the work hardly grows with the length of the list.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
MAX_RULE_BYTES = 64 << 20  # rules travel to every task
TOKEN = re.compile(r"[a-z0-9]+")
_LOWER = {c: c + 32 for c in range(65, 91)}

# Words of spam, gambling and adult sites, and parts of sites that hold no prose.
PATTERNS = ["^spam^", "^pills^", "^viagra^", "^casino^", "^poker^", "^betting^", "^porn^", "^xxx^", "^escort^", "^warez^", "^torrent^",
            "^doorway^", "||ads.", "||adserver.", "||track.", "||tracker.", "/login^", "/signup^", "/cart^", "/checkout^", "/wp-admin/"]


class HostRule(NamedTuple):
    """Verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


# What to do with some well-known parts of the web.
HOST_RULES = [
    HostRule("com", "/", ALLOW), HostRule("example.com", "/en/", BLOCK), HostRule("www.example.com", "/en/", ALLOW),
    HostRule("net", "/es/", BLOCK), HostRule("net", "/fr/", BLOCK),
]


def split_address(url: str | None) -> tuple[str, str, str]:
    """Host (A-Z as a-z), path, and what follows the path; all empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    return host.translate(_LOWER), path, rest[len(host) + len(path):]


def pattern_regex(pattern: str) -> str:
    """Regular expression that finds ``pattern`` in a host and what follows it."""
    start, body = (r"\A(?:[^/?#]*\.)?", pattern[2:]) if pattern.startswith("||") else ("", pattern)
    signs = {"*": ".*", "^": r"(?:\A|\Z|[^A-Za-z0-9])"}
    return start + "".join(signs.get(c) or re.escape(c) for c in body)


def pattern_tokens(pattern: str) -> list[str]:
    """Words that every fitting address has as whole words: those with a fixed sign on both sides."""
    whole = f"^{pattern[2:]}" if pattern.startswith("||") else f"*{pattern}"
    return [m[0] for m in TOKEN.finditer(whole.translate(_LOWER)) if whole[m.start() - 1] != "*" and whole[m.end():m.end() + 1] not in ("", "*")]


class RuleIndex:
    """Patterns by the token of theirs that occurs least often; those without one are tried on every address."""

    def __init__(self, patterns: Sequence[str], occurrences: dict[str, int]):
        self.by_token: dict[str, list[tuple[int, re.Pattern]]] = defaultdict(list)
        for i, pattern in enumerate(patterns):
            token = min(pattern_tokens(pattern), key=lambda t: (occurrences.get(t, 0), -len(t), t), default="")
            self.by_token[token].append((i, re.compile(pattern_regex(pattern), re.DOTALL)))

    def fitting(self, address: str) -> Iterator[int]:
        """Numbers of the patterns that fit."""
        for token in {"", *TOKEN.findall(address.translate(_LOWER))}:
            for i, regex in self.by_token.get(token, ()):
                if regex.search(address):
                    yield i


def token_occurrences(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many addresses each of ``tokens`` stands; ``urls`` has one column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                found.update(tokens.intersection(TOKEN.findall("".join(split_address(url)).translate(_LOWER))))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["token", "n"])
    return {r.token: r.n for r in urls.mapInArrow(count, "token STRING, n BIGINT").groupBy("token").agg(F.sum("n").alias("n")).collect()}


def judge_addresses(pages: DataFrame, host_rules: Sequence[HostRule], patterns: Sequence[str] = PATTERNS,
                    id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The id, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` of every page.

    The longest fitting host rule decides. Without one, a page is blocked if any of ``patterns`` fits (the
    first of them is named) and allowed if none does, also without an address. Rows that repeat are
    judged alike; other columns are not read. Both lists are sent to every task and together may
    take ``MAX_RULE_BYTES``.
    """
    rules = [*(f"||{r.host}{r.path}" for r in host_rules), *patterns]
    if sum(len(r.encode()) for r in rules) > MAX_RULE_BYTES:
        raise ValueError(f"the rules take more than {MAX_RULE_BYTES} bytes")
    urls = pages.select(pages[id_col], pages[url_col].cast("string").alias("__url"))
    occurrences = token_occurrences(urls.select("__url"), {t for r in rules for t in pattern_tokens(r)})
    hosts = [(r.host + r.path, r.verdict) for r in host_rules]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules, occurrences)
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path, rest = split_address(url)
                fitting = sorted(index.fitting(host + path + rest))
                named = max((hosts[i] for i in fitting if i < len(hosts)), key=lambda r: len(r[0]), default=None)
                pattern = next((rules[i] for i in fitting if i >= len(hosts)), None)
                rows.append((host, path, *(named or (None, BLOCK if pattern else ALLOW)), pattern))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                             names=[id_col, "host", "path", "rule", "verdict", "pattern"])
    id_type = urls.schema[0].dataType.simpleString()
    return urls.mapInArrow(judge, f"`{id_col}` {id_type}, host STRING, path STRING, rule STRING, verdict STRING, pattern STRING")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address."""
    return judge_addresses(read_table(spark, folder, "pages"), HOST_RULES)
