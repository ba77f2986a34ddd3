"""Rules, addresses and aliases of pages, against verdicts worked out by hand."""

from ledgerlake.llm.url_filter import DEFAULT_RULES, address_from, judged_pages, page_links, plain_address
from pyspark.sql import functions as F

RULES = "host string, path string, verdict string"


def verdicts(table, pages, rules=DEFAULT_RULES, extra_links=()):
    df = table(pages, "page_id long, url string, html string, host string")
    links = page_links(df).union(table(list(extra_links), "a string, b string"))
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_pages(df, links, table(list(rules), RULES)).collect()}


def test_rules(table):
    urls = [
        "https://a.Example.ORG/es/1?x=/y#z",
        "http://example.org/en/12",
        "http://notexample.org/en/12",
        "https://x.com/de/a://b",
        "https://x.com?q=/de/",
        "ftp://net",
        "no address",
        None,
        "://org/",
    ]
    got = verdicts(table, [(i, u, None, "a host") for i, u in enumerate(urls)])
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("notexample.org", "/en/12", "org/", "allow"),
        3: ("x.com", "/de/a://b", "com/de/", "block"),
        4: ("x.com", "", None, "allow"),
        5: ("net", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("org", "/", "org/", "allow"),
    }


def test_verdicts_reach_aliases(table):
    bad, good = "http://bad.com/de/x", "http://x.com/fr/x"
    pages = [
        (1, "http://mirror.net/a", f'<LINK href="{bad}" rel="canonical">', ""),
        (2, "http://www.mirror.net/a/?utm_source=feed#top", "<p>the same page by another spelling</p>", ""),
        (3, "http://moved.net/b", '<meta http-equiv="refresh" content="0; url=/c">', ""),
        (4, "http://moved.net/c", "", ""),
        (5, "http://other.net/", None, ""),
        (6, "http://both.net/", "", ""),
        (7, "http://x.org/p", f"<link rel=canonical href={bad}/own>", ""),
        (7, "http://x.org/p", None, ""),
    ]
    links = [
        ("http://moved.net/c", "http://far.net/"),
        ("http://far.net/", bad),
        ("http://both.net/", good),
        ("http://both.net/", f"{bad}/both"),
        (None, bad),
    ]
    got = {i: v[3] for i, v in verdicts(table, pages, extra_links=links).items()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}


def test_relative_addresses(table):
    want = {
        "page.html": "http://a.net/b/c/page.html",
        "../x?y=/../z": "http://a.net/b/x?y=/../z",
        "../../../x/.": "http://a.net/x/",
        "./": "http://a.net/b/c/",
        "?id=2": "http://a.net/b/c/d?id=2",
        "/x/../y": "http://a.net/y",
        "//b.net/x": "https://b.net/x",
        "http://b.net/../x": "http://b.net/../x",
        "#top": None,
        "mailto:me": None,
        "": None,
    }
    df = table([(t,) for t in want], "to string")
    assert {r[0]: r[1] for r in df.select("to", address_from(F.lit("http://a.net/b/c/d?id=1"), F.col("to"))).collect()} == want
    assert df.where("to = 'page.html'").select(address_from(F.lit("http://a.net"), F.col("to"))).first()[0] == "http://a.net/page.html"
    pages = [(1, "http://a.net/b/c", "<link rel=canonical href=../x.html>", ""), (2, "http://a.net/x.html", "", "")]
    assert {v[3] for v in verdicts(table, pages, rules=[("a.net", "/x", "block")]).values()} == {"block"}


def test_plain_addresses(table):
    df = table([("HTTP://WWW.A.net/B.html?ref=x&page=2#t",), ("https://a.net/B/?page=2",), ("https://a.net/B?page=3",)], "url string")
    got = {r[0] for r in df.select(plain_address(F.col("url"))).collect()}
    assert got == {"https://a.net/B?page=2", "https://a.net/B?page=3"}


def test_no_rows(table):
    assert verdicts(table, []) == {} and verdicts(table, [(1, "http://a.com/de/", None, "")], rules=())[1][3] == "allow"
