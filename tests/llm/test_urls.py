import re

import numpy as np
import pytest

from sensorflow.llm import urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
         ("block", "a.b.org", "/fr/x"), ("block", "any.org", ""), ("allow", "any.org", "/a/b/c"), ("allow", None, "/"), ("block", "", "/"), ("block", "net", "/")]
URLS = ["https://www.Example.NET/en/7?x#y", "http://example.net/en", "http://x.net", "http://x.net/", "ftp://a.example.com/de/", "http://myexample.com/de/",
        "http://example.com/DE/", "http://A.B.org/fr/xyz/1", "http://b.org/fr/xyz", "x://any.org", "x://q.any.org?/", "x://any.org/a/b/cd/e", "x://any.org/a/b",
        "no url net/", "", None, "://net/", "a://b://net/", "http://.net/", "http://net./", "http://u@x.net:80/", "http://é.net/\n/", "x://y.net/" + "/a" * 3000, "x://" + "s." * 3000 + "net/"]


def judged(url):
    m = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[2]), m[3]) if m else ("", "")
    fits = [(len(h + p), len(h), a, h + p) for a, h, p in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_verdicts_equal_a_plain_check_of_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "clash", i) for i, u in enumerate([*URLS, *URLS[:3]])], "page_id long, url string, host string, number long").repartition(3)
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    got = urls.judge_urls(pages, rules).select("row.url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(URLS) + 3
    for row in got:
        assert tuple(row)[1:] == judged(row.url), row.url
    assert urls.judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, rules.where("false")).collect()} == {"allow"}


def test_the_filter_loses_no_key_and_passes_few_others(spark):
    rng = np.random.default_rng(1)
    keys = rng.integers(-(1 << 63), (1 << 63) - 1, 20_000)
    table = urls.build_filter(spark.createDataFrame([(int(k),) for k in keys], "key long"), len(keys))
    assert urls.may_contain(table, keys).all()
    assert urls.may_contain(table, rng.integers(-(1 << 63), (1 << 63) - 1, 100_000)).mean() == pytest.approx(0, abs=0.01)
