from caseflow.llm import queries, url_filter
from caseflow.llm.url_filter import Rule


def judge_plainly(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        at = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:at])
        path = rest[at:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_verdicts_match_every_rule_tried(spark, odd):
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    got = {r["page_id"]: tuple(r)[1:] for r in queries.page_verdicts(spark, odd).collect()}
    assert got == {k: judge_plainly(url, queries.URL_RULES) for k, url in pages.items()}


def test_odd_urls_and_several_tries(spark, monkeypatch):
    rules = [*queries.URL_RULES, Rule("block", "a.com", "/x/y"), Rule("allow", "a.com", "/x/yz/"), Rule("block", "a.com", "")]
    urls = [None, "", "a.com/x", "http://A.com", "http://a.com/x/yes", "https://b.a.com/x/yz/1?q=/en/", "ftp://example.com/en/", "x://www.EXAMPLE.com/en/?a#b",
            "http://example.com/en", "http://myexample.com/en/", "://net/es/", "http://u.net#/fr/", "http://ÄB.net/fr/é\n/x", "http://a.com:80/x", "http://a://b.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for size in (200_000, 2):
        monkeypatch.setattr(url_filter, "RULES_PER_TRIE", size)
        got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
        assert got == {k: judge_plainly(url, rules) for k, url in enumerate(urls)}
    assert {r["verdict"] for r in url_filter.judge_urls(pages, [], "block").collect()} == {"block"}
