"""Url verdicts and WARC archives."""

import hashlib
import re
from collections import Counter

from seamline.llm.url_templates import judge_urls
from seamline.llm.warc import read_archives, write_archives

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def brute_rule(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_longest_rules(spark):
    urls = [None, "", "no scheme/at all", "http://", "https://A.Example.ORG/es/1?x#y", "http://example.org/en/12", "http://example.org/en/2",
            "http://notexample.org/es/", "http://org", "http://org/", "x://com/fr/a://b", "http://É.com/de/", "http://a.com?de/", "http://a.net/#/x",
            "http://evilorg/x", "http://a.com/de/1\nb", "http://a.com/de/1", "http://a.com/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as template")
    got = {r["page_id"]: r for r in judge_urls(pages, RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = brute_rule(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == RULES[rule] if rule else got[i]["verdict"] in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_unruled_urls_follow_the_labels_of_their_template(spark):
    """Rules know only part of each branch: /ads/1... is blocked, /news/1... allowed; the rest follows."""
    urls = [f"http://site.test/{kind}/{n}" for kind in ("ads", "news") for n in range(100, 300)]
    rules = {"site.test/ads/1": "block", "site.test/news/1": "allow"}
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {(r["path"].split("/")[1], r["verdict"]) for r in rows if r["rule"] is None} == {("ads", "block"), ("news", "allow")}
    assert {r["template"] for r in rows if r["rule"] is None} == {"/ads/*", "/news/*"}


def test_pages_without_labels_of_their_kind_are_allowed(spark):
    """Blocked /de/ pages, however many and whatever else the host has, say nothing about /en/ pages."""
    hosts = {"many.com": {"de": 300, "en": 300}, "mixed.com": {"de": 40, "fr": 9, "en": 50}, "few.com": {"de": 4, "fr": 3, "en": 5}}
    urls = [f"http://{host}/{kind}/page-{n}" for host, kinds in hosts.items() for kind, pages in kinds.items() for n in range(pages)]
    urls += [f"http://{host}/{kind}/{name}" for host, kinds in hosts.items() for kind in kinds for name in ("about", "team")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    assert len(rows) == len(urls)
    assert {(r["path"].split("/")[1], r["verdict"]) for r in rows} == {("de", "block"), ("fr", "allow"), ("en", "allow")}


def test_many_labelled_branches_speak_for_their_siblings(spark):
    """Users are a variable segment: with the shops of enough of them blocked, the others' are too."""
    urls = [f"http://site.test/{user}/shop" for user in ("ann", "abe", "ada", "alf", "amy", "art", "bob", "cleo")] + ["http://site.test/docs"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {"site.test/a": "block"}).collect()
    assert {r["path"]: r["verdict"] for r in rows if r["rule"] is None} == {"/bob/shop": "block", "/cleo/shop": "block", "/docs": "allow"}


def test_a_few_blocked_labels_are_not_enough(spark):
    """Smoothing outweighs five blocked urls of a kind, not six."""
    urls = [f"http://{host}.test/{shop}-shop" for host, blocked in (("five", "abcde"), ("six", "abcdef")) for shop in (*("a" + x for x in blocked), "new")]
    rules = {"five.test/a": "block", "six.test/a": "block"}
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("rule is null").collect()
    assert {r["host"]: r["verdict"] for r in rows} == {"five.test": "allow", "six.test": "block"}


def test_archives_round_trip(spark, tmp_path):
    long, other, short = "<p>é</p>" * 40, "<b>" * 50, "tiny"
    rows = [(5, "http://a/5", long), (3, "http://a/3", long), (9, None, long), (1, "http://a/1\r\nX: y", short), (2, "", short), (4, "u", None), (6, "u", ""),
            (7, "u", other), (7, "u", other), (8, "u", other + "."), (10, "u", "WARC/1.1\r\n\r\n" * 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as id", "2 as part")
    records = read_archives(write_archives(pages, f"{tmp_path}/archives", "2025-01-01T00:00:00Z")).collect()
    payloads = {r["record_id"]: bytes(r["payload"]).decode() for r in records if r["record_type"] == "response"}
    first = {}
    for key, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", key)
    want = sorted((str(k), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for k, _, h in rows)
    assert sorted((r["record_id"], r["payload_bytes"], r["payload_digest"]) for r in records) == want
    revisits = sorted((r["record_id"], r["refers_to"]) for r in records if r["record_type"] == "revisit")
    assert revisits == [("5", "3"), ("7", "7"), ("9", "3")]
    assert all(payloads[str(k)] == (h or "") for k, _, h in rows if str(k) in payloads)
    unnamed = spark.createDataFrame([(None, "u", long), (None, "v", other), (None, "v", other), (3, "w", long)], "page_id long, url string, html string")
    records = read_archives(write_archives(unnamed, f"{tmp_path}/unnamed", "2025-01-01T00:00:00Z")).collect()
    assert Counter((r["record_id"], r["record_type"], r["refers_to"]) for r in records) == {
        (None, "response", None): 2, (None, "revisit", "3"): 1, ("3", "response", None): 1}
    assert read_archives(write_archives(pages.limit(0), f"{tmp_path}/none", "2025-01-01T00:00:00Z")).count() == 0
