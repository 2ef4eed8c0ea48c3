"""Allow or block URLs by host and path rules, and let a decision about one
URL hold for the URLs that redirect to it or name it as canonical."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricewell.llm.components import connected_components
from pricewell.llm.tables import ascii_lower, materialize

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical["']?[^>]*>"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh["']?[^>]*>"""
_HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_TARGET = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""
# Query parameters that say where a visitor came from, not which page it is.
_TRACKING = r"(?i)([?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null or without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def canonical(url: Column) -> Column:
    """One spelling for URLs that servers commonly redirect to each other:
    without scheme, fragment, tracking parameters and closing slash."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(rest, _TRACKING, "$1"), r"[?&]+$", "")
    return F.concat(host(url), F.regexp_replace(query, r"/$", ""))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    def step(taken: Column, part: Column) -> Column:
        up = F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", taken).otherwise(F.concat(taken, F.array(part)))

    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")


def resolve(target: Column, url: Column) -> Column:
    """The absolute URL of a link found on the page at ``url``; null for what
    is no page address, such as ``mailto:``."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), host(url))
    folder = F.when(path(url) == "", F.lit("/")).otherwise(F.regexp_replace(path(url), r"[^/]*$", ""))
    place = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.substring(target, F.length(place) + 1, F.length(target))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), target)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), F.lit(None))
            .when(place == "", F.concat(site, path(url), rest))
            .when(target.startswith("/"), F.concat(site, _without_dots(place), rest))
            .otherwise(F.concat(site, _without_dots(F.concat(folder, place)), rest)))


def redirects(pages: DataFrame) -> DataFrame:
    """``source, target`` URLs of all canonical links and refresh redirects in
    ``url, html`` rows.  Relative targets are resolved against the page's own
    URL; pages without one are left out."""
    def named(tag: str, address: str) -> Column:
        return F.transform(F.regexp_extract_all("html", F.lit(tag), F.lit(0)), lambda t: F.regexp_extract(t, address, 1))

    found = F.explode(F.concat(named(_LINK, _HREF), named(_REFRESH, _TARGET)))
    return (pages.where(F.col("url").contains("://")).select("url", found.alias("found")).where("found <> ''")
            .select(F.col("url").alias("source"), resolve(F.col("found"), F.col("url")).alias("target"))
            .where("target is not null"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host, path`` row.

    ``rules`` has ``rule_host, rule_path, action``.  A rule fits its host and
    all subdomains if the path starts with the rule's.  Adds ``rule`` and
    ``action``, null where none fits.  Rules are first matched to distinct
    hosts, so a host with very many URLs needs no large group.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    per_host = (urls.select("host").distinct().select("host", F.explode(ends).alias("rule_host"))
                .join(rules, "rule_host").groupBy("host")
                .agg(F.collect_list(F.struct(F.length(F.concat("rule_host", "rule_path")).alias("size"),
                                             F.concat("rule_host", "rule_path").alias("rule"),
                                             "rule_path", "action")).alias("fitting")))
    best = F.array_max(F.filter("fitting", lambda r: F.startswith(F.col("path"), r["rule_path"])))
    return (urls.join(per_host, "host", "left").withColumn("best", best)
            .select(*urls.columns, F.col("best.rule").alias("rule"), F.col("best.action").alias("action")))


def judge_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``page_id, url``.

    A rule that fits a URL decides it.  The others take the decision of
    their equivalents: URLs joined by ``aliases`` (``source, target``) or by
    having one canonical spelling form a component, which is allowed if any
    member is explicitly allowed, else blocked if any is blocked, else
    allowed.  Alias targets count even if they are not pages themselves.
    Null or malformed URLs have an empty host and path and are allowed.
    Repeated rows are judged alike, and no page gives no row.
    """
    known = materialize(
        pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                     F.xxhash64(canonical(F.col("url"))).alias("node")), "urls")
    ends = materialize(
        aliases.select(F.xxhash64(canonical(F.col("source"))).alias("a"), F.xxhash64(canonical(F.col("target"))).alias("b"),
                       F.col("target").alias("url")), "aliases")
    component = connected_components(ends.select("a", "b"))
    every = known.select("host", "path", "node").union(
        ends.select(host(F.col("url")), path(F.col("url")), F.col("b"))).distinct()
    judged = materialize(match_rules(every, rules), "judged")
    decided = (judged.where("action is not null").join(component, "node", "left")
               .groupBy(F.coalesce("component", "node").alias("class"))
               .agg(F.max(F.col("action") == "allow").alias("allowed")))
    by_node = (judged.select("node").distinct().join(component, "node", "left")
               .join(decided, F.coalesce("component", "node") == F.col("class"))
               .select("node", F.when(F.col("allowed"), "allow").otherwise("block").alias("inherited")))
    own = judged.select("host", "path", "node", "rule", "action")
    return (known.join(own, ["host", "path", "node"], "left").join(by_node, "node", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("action", "inherited", F.lit("allow")).alias("verdict")))
