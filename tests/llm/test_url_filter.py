import math
import re

from orderflux.llm import url_filter as uf
from orderflux.llm.common import read_table
from tests.helpers import data_dir

#: Made-up addresses, odd ones included.
URLS = [
    None, "", "no scheme/at all", "http://", "HTTP://A.Example.NET/en/1", "http://example.net/en", "http://example.net", "http://notexample.net/en/", "https://x.example.com/de/5?q=1&r=2#f",
    "https://x.example.com/DE/5", "http://ÉX.org/fr/a", "http://org/fr/?x", "http://borg/fr/", "http://a.org#/fr/", "http://a.org?u=http://b.net/", "http://h.net:80/", "x" * 5000 + "://q.net/" + "y" * 5000,
]
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def plain(url):
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def table(spark, urls=URLS):
    return spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string").selectExpr("*", "1 as suffix", "2 as features", "3 as verdict", "4 as url_host")


def test_rules_equal_a_plain_implementation(spark):
    pages = table(spark, URLS * 3)
    out = uf.judge_urls(pages)
    got = {r["page_id"]: r for r in out.collect()}
    assert len(got) == 3 * len(URLS) and {"suffix", "features", "url_host"} < set(out.columns)
    for i, r in got.items():
        host, path, rule, verdict = plain(URLS[i % len(URLS)])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), URLS[i % len(URLS)]
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")


def test_features(spark):
    url = "http://a.b/c//d7?x=1&y="
    got = spark.range(1).select(*[v.alias(k) for k, v in uf.lexical_features(uf.F.lit(url)).items()]).first().asDict()
    entropy = -sum(url.count(c) / len(url) * math.log2(url.count(c) / len(url)) for c in set(url))
    assert abs(got.pop("entropy") - entropy) < 1e-9
    assert got == {"length": len(url), "depth": 2, "digits": 2 / len(url), "parameters": 2}


def test_trees_learn_labelled_urls_and_one_kind_teaches_nothing(spark):
    rows = [(f"http://h{i}.example.com/{'a/b/c/d/' if i % 2 else ''}{i}", bool(i % 2)) for i in range(300)] + [(None, True), ("http://x.y/", None)]
    labels = spark.createDataFrame(rows, "url string, blocked boolean")
    model = uf.fit(labels.where("url is null or not url like '%7'"))
    judged = model.blocked(labels.where("url like '%7' and blocked is not null"), "url", "found").collect()
    assert judged and all(r["found"] == r["blocked"] for r in judged)
    for some in (labels.limit(0), labels.where("blocked")):
        assert uf.fit(some).trees is None
    assert {r["verdict"] for r in uf.judge_urls(table(spark, ["http://a.com/", None])).collect()} == {"allow"}
    assert uf.judge_urls(table(spark).limit(0)).count() == 0


def test_copies_of_a_url_do_not_fill_the_sample(spark):
    urls = spark.createDataFrame([(f"http://h{i}.example.com/", bool(i % 2)) for i in range(20)], "url string, blocked boolean")
    first = urls.orderBy(uf.F.xxhash64("url")).limit(1)
    assert uf.fit(urls.union(first.crossJoin(spark.range(100)).drop("id")), sample_urls=20).trees is not None


def test_a_rule_for_one_path_does_not_decide_its_suffix(spark):
    """Made-up pages: deep German ones of one host are blocked, short French ones of another suffix allowed."""
    deep = [f"http://example.com/de/{i}/archive/2020/item?id={i}&ref=7" for i in range(300)]
    short = [f"http://site{i}.org/fr/" for i in range(300)]
    asked = ["http://other.com/en/", "http://other.com/en/4/archive/2020/item?id=4&ref=7", "http://a.org/en/", "http://example.org/en/5/archive/2020/item?id=5&ref=7"]
    pages = spark.createDataFrame([(u,) for u in deep + short + asked], "url string")
    got = {r["url"]: r["verdict"] for r in uf.judge_urls(pages).collect()}
    assert [got[u] for u in asked] == ["allow", "block", "allow", "block"]


def test_report_judges_every_page(spark):
    folder = data_dir("sf0.001")
    out = uf.page_verdicts(spark, folder)
    urls = {r["page_id"]: r["url"] for r in read_table(spark, folder, "pages").collect()}
    assert {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in out.collect()} == {i: plain(u)[:3] for i, u in urls.items()}
    assert "Python" not in out._jdf.queryExecution().toString()
