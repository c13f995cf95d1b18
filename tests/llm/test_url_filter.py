import os
import re

import pytest

from rillflow.llm.url_filter import (ALLOW, BLOCK, HOST_RULES, PATTERNS, HostRule, judge_addresses, page_verdicts, pattern_regex,
                                     pattern_tokens)
from rillflow.sources.tables import read_table


def plain(url, host_rules, patterns):
    """Every rule tried on the address."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)(.*)", url or "")
    host, path, rest = found.groups() if found else ("", "", "")
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [r for r in host_rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    if best:
        return host, path, best.host + best.path, best.verdict
    return host, path, None, BLOCK if any(re.search(pattern_regex(p), host + path + rest, re.DOTALL) for p in patterns) else ALLOW


# Made-up addresses for the test.
URLS = ["http://com/", "http://com", "http://COM?x", "https://A.Example.COM/en/1", "http://www.example.com/en/", "http://x.www.example.com/en/?a", "http://notexample.com/en/",
        "http://example.com/EN/", "http://a.net/es/1", "http://a.net/es", "http://a.net/x?u=/es/", "http://spam.org", "http://spammer.org/", "http://a.org/x?y=Spam", "http://a.org/\u212Aspam",
        "http://ads.a.org/", "http://loads.a.org/", "http://a.org/login", "http://a.org/logins", "no address", "", None, "://", "a://b://c", "http://a.org/x#casino", "http://a.org/a\nb/cart",
        "http://a.org/" + "x/" * 50_000 + "poker"]


def test_small_rows(spark):
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(URLS)], "page_id INT, url STRING, host STRING, verdict INT")
    patterns = [*PATTERNS, "*", "a*b", "||org^login"]
    for given in (PATTERNS, patterns[:-2], [*PATTERNS, "o*g/lo", "||a.org^login^"], []):
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_addresses(pages, HOST_RULES, given).collect()}
        assert got == {i: plain(u, HOST_RULES, given) for i, u in enumerate(URLS)}
    assert judge_addresses(pages.limit(0), HOST_RULES).count() == 0
    assert judge_addresses(pages, []).where("rule IS NOT NULL").count() == 0


def test_rules_are_filed_under_whole_words():
    assert pattern_tokens("||example.com/en/") == ["example", "com", "en"]
    assert pattern_tokens("a^bc*de^") == [] and pattern_tokens("^bc^*/de") == ["bc"]


def test_too_many_rules(spark):
    with pytest.raises(ValueError, match="bytes"):
        judge_addresses(spark.createDataFrame([], "page_id INT, url STRING"), [HostRule("x" * (65 << 20), "/", ALLOW)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = [(r.page_id, *plain(r.url, HOST_RULES, PATTERNS)) for r in read_table(spark, folder, "pages").collect()]
    got = [tuple(r)[:5] for r in page_verdicts(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
