import re

import pytest
from pyspark.sql import functions as F

from lifelens.llm.url_filter import RULES, canonical, filter_urls

URLS = [
    None, "", "no scheme", "://", "http://example.org", "http://EXAMPLE.org/es/1", "https://a.example.org/en/12?x=://b.com/de/",
    "http://notexample.org/es/", "x://y.com?/de/", "http://shop.com/de/a#b", "http://shop.com/fr/", "http://com/de/", "http://bad.net/a/?utm_source=x",
    "https://www.bad.net:443/a#top", "http://bad.net/a?b=1&a=2", "http://bad.net/a?a=2&ref=q&b=1", "http://bad.net/ab", "a\n://bad.net/a", "http://İ.com/de/",
]


def parts(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")


@pytest.mark.parametrize("blocks", [1, 1 << 20])
def test_verdicts_equal_a_plain_evaluation(spark, blocks):
    listed = ["http://bad.net/a", "http://bad.net/a", "http://bad.net/a?a=2&b=1", None]
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(URLS + URLS)], "page_id long, url string, block string")
    bad = spark.createDataFrame([(u,) for u in listed], "url string")
    wanted_ids = {12, 13, 14, 15, 17}
    rows = filter_urls(pages, bad, blocks=blocks).collect()
    assert len(rows) == 2 * len(URLS)
    for row in rows:
        host, path = parts(URLS[row.page_id % len(URLS)])
        fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, "block" if row.page_id % len(URLS) in wanted_ids else "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict), row


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://bad.net/a")], "page_id long, url string")
    none = spark.createDataFrame([], "url string")
    assert [r.verdict for r in filter_urls(pages, none).collect()] == ["allow"]
    assert filter_urls(pages.limit(0), pages.select("url")).count() == 0


def test_canonical_spelling(spark):
    one = spark.createDataFrame([("HTTP://www.A.com:80/x/?b=2&utm_medium=m&a=1#f",)], "url string")
    assert one.select(canonical(F.col("url"))).first()[0] == "a.com/x?a=1&b=2"
