"""Block and allow rules for web pages that also reach the pages' aliases.

A page that redirects to a blocked address, or names it as its canonical one, is
the same page by another name. Addresses that such links tie together form a
component, and a block of one of them holds for all that no rule names. Where
one of them is allowed by a rule, that allowance comes first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.components import components
from parcelflow.llm.saving import saved


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and paths under ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, parts, 1), letters, letters.lower())
    return host, F.regexp_extract(url, parts, 2)


def _longest_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    order = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "allow"))
    for rule in order:  # the last one is asked first
        host = F.col("host")
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """What stays of an address after the redirects that most sites have.

    These lead from http to https, to or from ``www.``, and to or from a slash
    at the end. The part after ``#`` never reaches the site. Null without a host.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    host = F.regexp_replace(host, r"^www\.|:(80|443)$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path, "/+$", ""), query))


def _judged(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` with host, path, address and the rule that fits."""
    host, path = host_and_path(F.col("url"))
    return (
        urls.select("*", host.alias("host"), path.alias("path"), _address(F.col("url")).alias("address"))
        .withColumn("own", _longest_rule(rules))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target``: where each page says that it redirects or belongs.

    Read from ``<link rel="canonical">`` and ``<meta http-equiv="refresh">``.
    Relative targets are completed from the page's own address; ``..`` in them
    stays as it is.
    """

    def attribute(name: str) -> Column:
        value = F.regexp_extract("tag", rf"""(?i)\b{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
        return F.btrim(value, F.lit("\"' \t\r\n"))

    host, path = host_and_path(F.col("url"))
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*(?:canonical|refresh)[^>]*>"), F.lit(0))
    target = F.when(F.lower(attribute("rel")) == "canonical", attribute("href")).when(
        F.lower(attribute("http-equiv")) == "refresh",
        F.regexp_extract(attribute("content"), r"""(?i)\burl\s*=\s*["']?([^"']+)""", 1),
    )
    links = (
        pages.select("url", host.alias("host"), path.alias("path"), F.explode(tags).alias("tag"))
        .select("url", "host", "path", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("to"))
        .where("host <> '' and to <> ''")
    )
    to, site = F.col("to"), F.concat(F.lit("http://"), "host")
    return links.select(
        "url",
        F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), to)
        .when(to.startswith("//"), F.concat(F.lit("http:"), to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.rlike("^[?#]"), F.concat(site, "path", to))
        .otherwise(F.concat(site, F.regexp_replace("path", "[^/]*$", ""), to))
        .alias("target"),
    )


def _blocked_addresses(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Addresses that share a component with a blocked and no allowed one."""
    links = saved(alias_links(pages))
    edges = links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b"))
    linked = components(edges.where("b is not null"))
    decided = (
        _judged(pages.select("url").union(links.select("target")), rules)
        .where("own is not null")
        .groupBy("address")
        .agg(F.bool_or(F.col("own.verdict") == "allow").alias("allowed"))
    )
    blocked = (
        decided.join(linked, decided.address == linked.node, "left")
        .groupBy(F.coalesce("component_id", "address").alias("component_id"))
        .agg(F.bool_or("allowed").alias("allowed"))
        .where("not allowed")
        .select("component_id")
        .transform(saved)
    )
    members = linked.join(blocked, "component_id").select("node")
    return saved(blocked.union(members).distinct().toDF("address"))


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html) with its verdict.

    Columns: ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    longest rule that fits, else null), ``verdict`` (allow or block). A page
    that no rule fits is blocked if its aliases include a blocked address and
    none that a rule allows; otherwise it is allowed. Of equally long rules,
    the one with the longer host counts, then the one that allows.

    An address that is null or has no ``://`` has neither host nor path, no rule
    and no aliases, and is allowed. Null html has no links. Repeated rows, and
    rows without a ``page_id``, each get their verdict. Other columns of
    ``pages`` are ignored. The rules become one expression, so they should
    number hundreds at most.
    """
    blocked = _blocked_addresses(pages, rules)
    judged = _judged(pages.select("page_id", "url"), rules)
    by_alias = "own is null and address is not null"
    aliases = judged.where(by_alias).join(
        blocked.withColumn("alias_blocked", F.lit(True)), "address", "left"
    )
    return (
        judged.where(f"not ({by_alias})").withColumn("alias_blocked", F.lit(False))
        .unionByName(aliases)
        .select(
            "page_id", "host", "path", F.col("own.rule").alias("rule"),
            F.coalesce("own.verdict", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"),
        )
    )
