"""Rules and learned path templates on addresses made up for the tests."""

from knit.llm.url_filter import RULES, filtered_urls

SCHEMA = "page_id long, url string, host string, node string"


def plain_split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:cut], rest[cut:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def plain_rule(host, path):
    fits = [(len(of + start), of + start, verdict) for verdict, of, start in RULES if (host == of or host.endswith("." + of)) and path.startswith(start)]
    return max(fits)[1:] if fits else (None, None)


def test_rules_match_a_plain_reading(spark):
    urls = [
        None, "", "no scheme", "http://", "http://A.Example.NET/en/1?x=/de/", "https://example.net/EN/1", "ftp://b.net/", "http://net/x", "http://subnet/x",
        "http://x.example.com/de/5#a", "http://x.example.com/de", "http://notexample.com/de/5", "http://a.org/fr/1", "http://a.org?u=http://b.net/",
        "http://Ünï.ORG/fr/é", "line\nbreak://a.net/b\nc", "http://a.net" + "/long" * 20_000,
    ]
    rows = [(i, u, "own", None) for i, u in enumerate(urls)] + [(0, urls[4], None, None), (None, urls[6], None, None)]
    found = filtered_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    expected = []
    for i, u, *_ in rows:
        host, path = plain_split(u)
        expected.append((i, host, path, *plain_rule(host, path)))
    got = [(r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r.verdict for r in found} <= {"allow", "block"}


def test_templates_learn_from_labelled_pages(spark):
    rules = [("block", "shop.test", "/item/1"), ("allow", "shop.test", "/news/1")]
    rows = [(i, f"http://shop.test/{kind}/{i}/view", None, None) for i in range(100, 300) for kind in ("item", "news", "help")]
    found = filtered_urls(spark.createDataFrame(rows, SCHEMA), rules).where("rule is null").collect()
    verdicts = {(r.path.split("/")[1], r.verdict) for r in found}
    assert verdicts == {("item", "block"), ("news", "allow"), ("help", "allow")}
    assert {r.template for r in found} == {f"shop.test/{kind}/*/view" for kind in ("item", "news", "help")}


def test_alike_branches_are_merged(spark):
    rules = [("block", "a.test", f"/{kind}/1") for kind in ("ads", "promo")] + [("allow", "a.test", "/news/1")]
    rows = [(i, f"http://a.test/{kind}/{i}", None, None) for i in range(100, 200 + 5) for kind in ("ads", "promo", "news")]
    found = filtered_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()
    assert {r.template for r in found} == {"a.test/ads|promo/*", "a.test/news/*"}
    assert {r.verdict for r in found if "promo" in r.path} == {"block"}


def test_empty_table(spark):
    assert filtered_urls(spark.createDataFrame([], SCHEMA)).count() == 0
