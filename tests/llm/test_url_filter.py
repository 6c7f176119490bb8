import re

from courselake.llm.url_filter import RULES, judge_urls


def plain_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({i: i + 32 for i in range(65, 91)}), found[2]) if found else ("", "")
    fits = [(len(r), v, r) for v, r in RULES for site, _, rest in [r.partition("/")]
            if (host == site or host.endswith("." + site)) and path.startswith("/" + rest)]
    return host, path, max(fits)[2] if fits else None, max(fits)[1] if fits else None


ODD = [None, "", "no scheme.org/es/", "http://", "HTTP://A.Example.ORG/es/x?q#f", "https://example.org/en/12", "x://org/", "x://org",
       "x://notorg/", "http://é.com/de/1", "http://a.com/fr", "a://b://c.org/fr/", "http://h.com?x=/de/", "http://h.org\n/es/"]


def test_rules_fit_as_defined_and_the_rest_is_judged(spark):
    urls = ODD + [f"http://{h}.example.{t}/{lang}/{i}?a={i}" for i in range(40) for h in ("a", "cheap-pills-24")
                  for t in ("org", "com", "net") for lang in ("en", "es", "de", "fr")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages, trees=5).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_rule(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")


def test_trees_learn_how_blocked_urls_are_written(spark):
    rules = (("block", "evil.test/"), ("allow", "good.test/"))

    def url(site, i):
        numbered = "evil" in site or "afar" in site
        return f"http://{site}/" + (f"{'x' * (i % 5)}/{i}98{i}7?id={i}&ref=9" if numbered else "about/us")

    rows = [url(s, i) for i in range(200) for s in (f"h{i}.evil.test", f"h{i}.good.test", f"h{i}.afar.test",
                                                 f"h{i}.near.test")]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    new = judge_urls(pages, rules=rules, trees=5).where("rule is null")
    assert {(r.host[-9:], r.verdict) for r in new.collect()} == {("afar.test", "block"), ("near.test", "allow")}


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, None), (1, None), (2, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages).collect()] == ["allow"] * 3
    assert judge_urls(pages.limit(0)).count() == 0


def test_suffixes_outside_the_training_sample_count(spark):
    rules = (("block", "test/b"), ("allow", "test/a"))
    rows = [f"http://h.s{i}.test/{'ba'[i % 2]}{k}" for i in range(100, 400) for k in range(4)] + [f"http://h.s{i}.test/c5" for i in range(100, 400)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    new = judge_urls(pages, rules=rules, sample_rows=150, trees=5).where("rule is null").collect()
    right = sum(r.verdict == ("allow" if int(r.host[3:6]) % 2 else "block") for r in new)
    assert len(new) == 300 and right == 300
