"""Address rules against trying every rule on every address, in SQL and over made-up addresses."""

import os
import re

import pytest

from tests.oracle import compare, duckdb_rows
from tidecast.llm.jobs import url_verdicts_job
from tidecast.llm.url_filter import URL_VERDICTS_SQL, judged, rule_table

RULES = (("allow", "com/"), ("block", "Shop.com/a*/b"), ("block", "*ads*"), ("allow", "goods.ads.net"), ("block", "org/pre"), ("block", "*.x-*.io/"), ("allow", "same.de/"), ("block", "same.de/"), ("block", r"odd.fr/\E*(x"))
# Made up: addresses at the edges of the rules.
URLS = [
    "http://shop.com/a/b", "http://WWW.SHOP.com/a1/x/b2?q", "http://shop.com/A/b", "http://xshop.com/a/b", "http://shop.com", "http://shop.com?x=/a/b", "https://a.goods.ads.net/", "https://badsite.io/", "https://h.org/prefix",
    "https://h.org/p", "ftp://k.x-9.io/", "ftp://x-9.io/", "http://same.de/", "no scheme.com/", "", None, "a://b://c.com/d", "http://shop.com/a/b", r"http://odd.fr/\E1(x", "http://münchen.com/ä", "http://com/", "://com/#", "http://h.com/\nb",
]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = []
    for verdict, pattern in RULES:
        rule_host, slash, rest = pattern.partition("/")
        expression = r"(?:[^/]*\.)?" + "[^/]*".join(map(re.escape, rule_host.lower().split("*"))) + r"(?=/|\Z)" + ".*".join(map(re.escape, (slash + rest).split("*")))
        if re.match(expression, host + path, re.S):
            fits.append((len(pattern), pattern, verdict))
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_rules_match_trying_all_of_them(spark):
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(URLS)] + [(3, URLS[3], "h"), (None, URLS[0], "h")], "page_id long, url string, host string")
    rows = judged(pages, rule_table(spark, RULES)).collect()
    assert len(rows) == len(URLS) + 2
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected(URLS[r.page_id or 0])
    assert judged(pages.limit(0), rule_table(spark, RULES)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = url_verdicts_job(spark, base)
    columns, want = duckdb_rows(base, URL_VERDICTS_SQL)
    assert compare(got.columns, [tuple(r) for r in got.collect()], columns, want) is None
