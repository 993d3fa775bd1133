"""Block and allow rules for URLs, carried over to aliases of the same page.

A rule names a host and a path start.  A URL that a rule fits gets the verdict
of the longest one.  Others get the verdict of their aliases: pages declare
redirects and canonical links to other URLs, and the connected components of
those links are sets of URLs for one page.  A component is blocked if a rule
blocks any of its URLs, unless a rule explicitly allows one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.components import connected_components

Rule = tuple[str, str, str]  # host, path, "allow" or "block"

_URL = r"(?s)^(.*?)://([^/?#]*)([^?#]*)(\?[^#]*)?"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://`` or for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 3)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits; null if none does."""
    found = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, target)`` of each page's canonical link and of its redirect, where it has them."""
    targets = F.array(*[F.nullif(F.regexp_extract(F.coalesce(html_col, F.lit("")), p, 1), F.lit("")) for p in (_CANONICAL, _REFRESH)])
    found = pages.select(F.col(url_col).alias("url"), F.explode(F.array_compact(targets)).alias("to"))
    # An ampersand in an attribute is written as a character reference.
    to, scheme = F.regexp_replace("to", r"(?i)&(?:amp|#0*38|#x0*26);", "&"), F.regexp_extract("url", _URL, 1)
    site = F.concat(scheme, F.lit("://"), F.regexp_extract("url", _URL, 2))
    folder = F.regexp_extract(F.regexp_extract("url", _URL, 3), r"^(.*/)", 1)
    absolute = (F.when(to.contains("://"), to).when(to.startswith("//"), F.concat(scheme, F.lit(":"), to))
                .when(to.startswith("/"), F.concat(site, to))
                .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), to)))
    return found.where(F.col("url").contains("://")).select("url", absolute.alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """Verdict on every page's URL.

    ``links`` holds ``(url, target)`` pairs of aliases.  Returns the id, ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict``: the rule's, else that
    of the URL's aliases, else ``default``.  Scheme and fragment don't tell URLs
    apart.  A null URL or one without ``://`` has an empty host and path, fits no
    rule and has no aliases.
    """
    judged = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                          _node(F.col(url_col)).alias("node")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    members = connected_components(links.select(_node(F.col("url")).alias("a"), _node(F.col("target")).alias("b")), "a", "b")
    slash = F.concat(F.lit("x://"), F.col("node"))
    verdicts = members.withColumn("own", matching_rule(url_host(slash), url_path(slash), rules)["verdict"])
    sets = verdicts.groupBy("component").agg(F.max(F.col("own") == "allow").alias("allowed"), F.max(F.col("own") == "block").alias("blocked"))
    alias = F.when(F.col("allowed"), "allow").when(F.col("blocked"), "block")
    by_url = members.join(sets, "component").select("node", alias.alias("alias")).where("alias is not null")
    return judged.join(by_url, "node", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "alias", F.lit(default)).alias("verdict"))


def _node(url: Column) -> Column:
    """What tells URLs apart: host, path and query; null without a host."""
    return F.nullif(F.concat(url_host(url), url_path(url), F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 4)), F.lit(""))
