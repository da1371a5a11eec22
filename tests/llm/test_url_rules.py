import itertools

from ledgerlens.llm import url_rules

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/es/a": "allow", "com/fr/": "block", "b.com": "block", "a.b.com/x": "allow"}
ODD_URLS = [None, "", "no scheme", "http://", "x://://y/z", "http://Example.ORG?q=/es/", "http://a.org#/b", "http://org/", "http://xorg/", "http://..org/",
            "http://example.org:80/es/", "http://example.org/es/\n/x", "HTTP://EXAMPLE.org/ES/", "http://bücher.org/é"]


def _parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(mark) for mark in "/?#" if mark in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    return host, "".join(itertools.takewhile(lambda c: c not in "?#", rest[end:]))


def _fits(rule, host, path):
    rule_host, mark, rule_path = rule.partition("/")
    return f".{host}".endswith(f".{rule_host}") and path.startswith(mark + rule_path)


def test_verdicts_equal_trying_every_rule(spark):
    hosts = ["org", "example.org", "www.example.org", "myexample.org", "b.com", "a.b.com", "q.a.b.com", "com", "net"]
    urls = ODD_URLS + [f"http://{host}{path}" for host in hosts for path in ["", "/", "/es/", "/es/abc", "/fr/1", "/x?y", "/e"]]
    rows = [(n, url, "kept") for n, url in enumerate(urls * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdicts string").repartition(5)
    rules = spark.createDataFrame([*RULES.items(), *RULES.items(), (None, "block")], "rule string, verdict string")
    found = {row["page_id"]: row for row in url_rules.judge_urls(pages, rules).collect()}
    assert len(found) == len(rows)
    for page_id, url, _ in rows:
        host, path = _parts(url)
        rule = max((rule for rule in RULES if _fits(rule, host, path)), key=len, default=None)
        row = found[page_id]
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, RULES.get(rule, "allow")), url


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([("org/", "block")], "rule string, verdict string")
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0
    assert [row["verdict"] for row in url_rules.judge_urls(pages, rules.where("false"), "block").collect()] == ["block"]
