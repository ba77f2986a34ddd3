"""Allow or block web pages by host and path rules, also when they go by another address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.tables import saved
from ledgerlake.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path prefix, verdict)
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: So many rules at most are copied to every task; more are joined by host.
COPIED_RULES = 100_000

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*([^?#]*)", 1)


def plain_address(url: Column) -> Column:
    """The address that the usual spellings of a page redirect to.

    Without ``www.`` or ``m.``, ``.html``, a last slash, a fragment, and
    parameters that only say where a visitor came from; always ``https``.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    told = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref)="))
    address = F.concat(
        F.lit("https://"),
        F.regexp_replace(host_of(url), r"^(www|m)\.", ""),
        F.regexp_replace(path_of(url), r"(\.html?|/)$", ""),
    )
    return F.when(F.size(told) > 0, F.concat(address, F.lit("?"), F.array_join(told, "&"))).otherwise(address)


def _without_dots(path: Column) -> Column:
    """The path without ``.`` and ``..`` segments, each ``..`` taking away the one before it."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done)
        .otherwise(F.array_append(done, part)),
    )
    return F.array_join(kept, "/")


def address_from(url: Column, to: Column) -> Column:
    """The whole address that ``to`` means in a page at ``url``; null if it names no other page."""
    site = F.regexp_extract(url, "^.*?://[^/?#]*", 0)
    path, rest = F.regexp_extract(to, "^[^?#]*", 0), F.regexp_extract(to, r"[?#].*$", 0)
    folder = F.concat(F.regexp_extract(path_of(url), "^(.*)/", 1), F.lit("/"))
    return (
        F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(F.instr(to, "://") > 0, to))
        .when(to.startswith("//"), F.concat(F.lit("https:"), to))
        .when(to.startswith("/"), F.concat(site, _without_dots(path), rest))
        .when(to.startswith("?"), F.concat(site, path_of(url), to))
        .when((to != "") & ~to.startswith("#"), F.concat(site, _without_dots(F.concat(folder, path)), rest))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Pairs of addresses (``a``, ``b``) of the same page.

    A page's own address goes with its plain spelling, with the canonical
    address that it names, and with the one that it sends visitors to.
    Addresses in a page may be whole or relative to its own.
    """
    url = F.col(url_col)
    named = [F.regexp_extract(F.col(html_col), pattern, 1) for pattern in (CANONICAL, REFRESH)]
    whole = [address_from(url, to) for to in named]
    return (
        pages.where(F.instr(url, "://") > 0)
        .select(url.alias("a"), F.explode(F.array(plain_address(url), *whole)).alias("b"))
        .where("b is not null")
    )


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of every distinct ``url``: ``url, rule, verdict``; no row if none fits.

    A rule fits its host and all hosts below it, if the path starts with the
    rule's.  Of equally long rules, one that allows wins.
    """
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = rules.select(
        F.col("host").alias("above"), F.col("path").alias("prefix"), F.col("verdict"), F.concat("host", "path").alias("rule")
    )
    if rules.count() <= COPIED_RULES:
        named = F.broadcast(named)
    return (
        urls.distinct()
        .select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .select("url", "path", F.explode(above).alias("above"))
        .join(named, "above")
        .where(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), F.col("verdict") == "allow", "rule", "verdict")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def judged_pages(pages: DataFrame, links: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge each page by its own rule, or else by those of its other addresses.

    ``links`` holds pairs of addresses (``a``, ``b``) that lead to the same
    page: redirects, canonical links.  All addresses reachable over links are
    aliases.  A page with a rule of its own follows it.  Without one, it is
    allowed if a rule allows an alias, blocked if a rule blocks one, and
    allowed if there is none.

    Returns ``page_id, host, path, rule, verdict``, a row per row of
    ``pages``.  A null url, or one without ``://``, has an empty host and path
    and is allowed.
    """
    groups = saved(connected_components(links).withColumnRenamed("node", "url"), "aliases")
    own = pages.select(F.col(url_col).alias("url")).where("url is not null")
    ruled = saved(matching_rules(own.union(groups.select("url")), rules), "ruled")
    # The least verdict: "allow" comes before "block".
    inherited = saved(groups.join(ruled, "url").groupBy("component").agg(F.min("verdict").alias("inherited")), "inherited")
    by_alias = groups.join(inherited, "component").select("url", "inherited")
    return (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
        .join(ruled, "url", "left")
        .join(by_alias, "url", "left")
        .select(
            "page_id",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            "rule",
            F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, data_dir: str, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """Whether each crawled page is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    table = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    return judged_pages(pages, page_links(pages), table)
