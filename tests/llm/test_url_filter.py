"""Rules, url parts and shrunk host reputations."""

from __future__ import annotations

import pytest

from subscription_warehouse.llm.jobs import filtered_urls
from subscription_warehouse.llm.url_filter import Rule, filter_urls, with_levels

RULES = (Rule("good.org", "/", "allow"), Rule("good.org", "/ads/", "block"), Rule("bad.net", "/", "block"),
         Rule("pages.com", "/spam", "block"), Rule("pages.com", "/fine", "allow"))


def _judge(spark, urls):
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    return {r.page_id: r for r in filter_urls(df, RULES).collect()}


def test_url_parts_and_longest_rule(spark):
    got = _judge(spark, ["HTTP://WWW.Good.ORG/Ads/x?y", "http://good.org/ads/x#y", "https://good.org", "no scheme",
                         None, "", "a://b.c?d://e/f", "x://notgood.org/", "http://À.Net/p\nq?r", "http://good.org/ads/x#y"])
    parts = [(r.host, r.path, r.rule, r.rule and r.verdict) for _, r in sorted(got.items())]
    assert parts == [
        ("www.good.org", "/Ads/x", "good.org/", "allow"), ("good.org", "/ads/x", "good.org/ads/", "block"),
        ("good.org", "", None, None), ("", "", None, None), ("", "", None, None), ("", "", None, None),
        ("b.c", "", None, None), ("notgood.org", "/", None, None), ("À.net", "/p\nq", None, None),
        ("good.org", "/ads/x", "good.org/ads/", "block")]


def test_reputation_shrinks_from_host_to_domain_to_suffix(spark):
    urls = ["http://a.pages.com/spam"] * 60 + ["http://b.pages.com/fine"] * 60 + ["http://good.org/"] * 200
    urls += ["http://c.pages.com/spam", "http://a.pages.com/x", "http://b.pages.com/x", "http://c.pages.com/x",
             "http://d.pages.com/x", "http://other.com/x", "http://far.zone/x"]
    got = _judge(spark, urls)
    a, b, c, d, other, far = (got[i] for i in range(321, 327))
    assert (a.verdict, b.verdict, c.verdict, d.verdict) == ("block", "allow", "allow", "allow")
    assert b.bad_share < d.bad_share < c.bad_share < a.bad_share
    assert [r.level for r in (a, d, other, far)] == ["host", "domain", "suffix", ""]
    assert a.bad_bound < a.bad_share and far.bad_share == pytest.approx(got[326].bad_share)


def test_without_rows_or_labels(spark):
    assert _judge(spark, ["http://new.example/x"])[0].verdict == "allow"
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_registered_domains(spark):
    hosts = {"a.shop.co.uk": ("shop.co.uk", "co.uk"), "shop.co.uk:8080": ("shop.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
             "x.y.com:80": ("y.com", "com"), "y.com:": ("y.com", "com"), "local": ("local", "local"), "": ("", "")}
    rows = with_levels(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert {r.host: (r.domain, r.suffix) for r in rows} == hosts


def test_sites_under_one_long_suffix_do_not_share_a_reputation(spark):
    rules = (Rule("bad.co.uk", "/spam", "block"), Rule("fine.co.uk", "/", "allow"))
    urls = ["http://bad.co.uk/spam"] * 80 + ["http://fine.co.uk/"] * 80 + ["http://www.bad.co.uk:81/x", "http://new.co.uk/x"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.level, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert got[160] == ("domain", "block") and got[161] == ("suffix", "allow")


def test_verdict_of_every_rule(spark, tmp_path):
    expected = {"http://a.org/x": ("org/", "allow"), "http://example.org/es/x": ("example.org/es/", "block"),
                "http://www.example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
                "http://a.com/fr/x": ("com/fr/", "allow"), "http://a.com/de/x": ("com/de/", "block")}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in filtered_urls(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(expected))] == list(expected.values())
