"""Filter pages with URL allow and block rules, and propagate blocks to aliases.

Two addresses are aliases if one redirects to the other, declares it as canonical, or normalises to
it. A block propagates through the connected components of the alias graph. An explicit allow takes
precedence: that address is never blocked, and blocks do not propagate through it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.llm.columns import let, lower_ascii
from mailclock.llm.components import connected_components
from mailclock.llm.pages import (
    extract_attribute,
    normalise_host,
    extract_start_tags,
    url_host,
    url_path,
    url_query,
)
from mailclock.llm.tables import broadcast_if_small
from mailclock.sources.scratch import ScratchDir, stored

ALLOW, BLOCK = "allow", "block"

_REFRESH_TARGET_PATTERN = r"""(?i)^[\d.\s]*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*)"""


def _parse_address(url: str) -> Column:
    """Parse a URL column into a struct of host, path and query, dropping scheme and fragment."""
    parts = (
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        url_query(url).alias("query"),
    )
    return F.struct(*parts)


def _normalise_address(address: Column) -> Column:
    path = F.when(address["path"] == "", "/").otherwise(address["path"])
    return address.withField("host", normalise_host(address["host"])).withField(
        "path", path
    )


def _extract_alias_links(html: str) -> Column:
    """Extract a page's canonical link and meta refresh ``targets``, and their ``base`` URL."""

    def extract_target(tag: Column) -> Column:
        is_canonical = extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = F.lower(extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = F.regexp_extract(
            extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        return F.when(is_canonical, extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    def parse_tags(tags: Column) -> Column:
        base = extract_attribute(
            F.get(F.filter(tags, lambda tag: tag.ilike("<base%")), 0), "href"
        )
        targets = F.filter(
            F.transform(tags, extract_target), lambda target: target != ""
        )
        return F.struct(base.alias("base"), targets.alias("targets"))

    return let(extract_start_tags(html, "base", "link", "meta"), parse_tags)


def _to_absolute_url(url: str, base: str | None, target: str) -> str | None:
    try:
        return urljoin(
            urljoin(url, base or ""), re.sub("&amp;|&#0*38;", "&", target.strip())
        )
    except ValueError:
        return None


def _resolve_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = [_to_absolute_url(**link) for link in batch.to_pylist()]
        yield pa.record_batch(
            {"url": batch["url"], "target": pa.array(targets, pa.string())}
        )


def _build_alias_pairs(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return the distinct (``address``, ``alias``) pairs in which both have a host."""
    raw_links = pages.filter("address.host != ''").selectExpr(
        "url", "base", "explode(targets) target"
    )
    links = raw_links.mapInArrow(_resolve_links, "url string, target string")
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    pairs = pages.select("address", _normalise_address(F.col("address")).alias("alias"))
    pairs = pairs.union(links.select(_parse_address("url"), _parse_address("target")))
    return pairs.filter(
        "address != alias AND address.host != '' AND alias.host != ''"
    ).distinct()


def _match_longest_rules(
    addresses: DataFrame, rules: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each matched ``address``."""
    path = F.coalesce("path", F.lit("")).alias("path")
    rules = rules.select("action", lower_ascii("host").alias("host"), path)
    rules = scratch.store(
        rules.filter(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    )
    # A host suffix with more domain labels than the deepest rule cannot match.
    max_depth = rules.selectExpr("max(size(split(host, '[.]')))").first()[0] or 1
    depths = f"sequence(1, least(size(split(address.host, '[.]')), {max_depth}))"
    suffixes = F.expr(
        f"transform({depths}, n -> substring_index(address.host, '.', -n))"
    )
    matches = (
        addresses.select("address", F.explode(suffixes).alias("host"))
        .join(broadcast_if_small(rules), "host")
        .filter("startswith(address.path, path)")
    )
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_matches = matches.groupBy("address").agg(F.max(priority).alias("best"))
    return best_matches.select("address", "best.rule", "best.action")


def _propagate_blocks(
    aliases: DataFrame, rule_matches: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each ``address`` whose alias component contains a blocked address.

    ``blocked_through`` is the lexicographically smallest blocked address in that component.
    """
    allowed = rule_matches.filter(F.col("action") == ALLOW).select("address")
    blocked = rule_matches.filter(F.col("action") == BLOCK).select("address")
    edges = aliases.join(allowed, "address", "left_anti")
    edges = edges.join(allowed.toDF("alias"), "alias", "left_anti")
    components = connected_components(edges, scratch).withColumnRenamed(
        "node", "address"
    )
    address_string = F.concat("address.host", "address.path", "address.query")
    block_sources = components.join(blocked, "address").groupBy("label")
    block_sources = scratch.store(
        block_sources.agg(F.min(address_string).alias("blocked_through"))
    )
    return components.join(block_sources, "label").drop("label")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_through`` per page.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``redirects``, if the crawler recorded them,
    has ``url`` and ``target``. ``rules`` has ``action`` (allow or block), ``host`` and ``path`` and
    may be of any size. A rule matches its host and all subdomains if its path is a prefix of the
    page's path. The longest matching rule wins, and allow wins ties. A page with no matching rule
    is allowed unless it is an alias of a blocked address, which is reported in ``blocked_through``.
    That address need not appear in ``pages``.

    A null URL, or one without ``://``, has an empty host and path, no rule and no aliases. Null
    HTML has no links, and malformed links are skipped. Rules without a host or a known action are
    ignored, and a null rule path is treated as empty. Duplicate rows and ids are classified
    independently. Other columns are dropped.
    """
    with ScratchDir(pages.sparkSession) as scratch:
        parsed_columns = _parse_address("url").alias("address"), F.inline(
            F.array(_extract_alias_links("html"))
        )
        pages = scratch.store(pages.select("page_id", "url", *parsed_columns))
        aliases = scratch.store(_build_alias_pairs(pages, redirects))
        addresses = pages.select("address").union(
            aliases.selectExpr("stack(2, address, alias)")
        )
        rule_matches = scratch.store(_match_longest_rules(addresses, rules, scratch))
        propagated_blocks = scratch.store(
            _propagate_blocks(aliases, rule_matches, scratch)
        )

        joined = pages.join(rule_matches, "address", "left")
        has_rule = F.col("rule").isNotNull()
        # Materialise between the joins, since adaptive execution splits skewed keys for only one.
        joined = scratch.store(joined).join(propagated_blocks, "address", "left")
        blocked_through = F.when(~has_rule, F.col("blocked_through"))
        verdict = (
            F.when(has_rule, F.col("action"))
            .when(blocked_through.isNotNull(), BLOCK)
            .otherwise(ALLOW)
        )
        verdict_columns = verdict.alias("verdict"), blocked_through.alias(
            "blocked_through"
        )
        return stored(
            joined.select(
                "page_id", "address.host", "address.path", "rule", *verdict_columns
            )
        )
