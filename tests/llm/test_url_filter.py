"""URL rules against a plain reading of each URL."""

from quaysight.llm import url_filter

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
URLS = [
    "http://www.Example.ORG/es/1?x=1", "https://example.org/en/148.html#a", "https://a.b.example.org/en/2", "http://notexample.org/es/",
    "http://a.com/de/", "http://a.com/de", "http://a.com/fr/x://y/de/", "http://com/fr/", "http://org", "http://org/", "http://a.org?q=/es/", "no scheme",
    "://example.org/es/", "", None, "http:///es/", "http://a..org/x", "http://example.org./es/", "ftp://É.org/es/\nx",
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        n = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:n])
        path = rest[n:].split("?")[0].split("#")[0]
    fit = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fit, key=lambda x: len(x[0])) if fit else (None, "allow")
    return host, path, rule, verdict


def test_equals_reading_each_url(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] * 2, "page_id long, url string, rule string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block"), ("x.org", None, "block")], "host string, path string, verdict string")
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in url_filter.apply_rules(pages, rules).collect())
    want = [(i, h, p, r or "", v) for i, u in enumerate(URLS) for h, p, r, v in [expected(u)]]
    assert got == sorted(want * 2)
    assert {r.verdict for r in url_filter.apply_rules(pages, rules.limit(0), "block").collect()} == {"block"}
