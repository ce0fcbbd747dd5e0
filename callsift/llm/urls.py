"""URL filtering that propagates block rules to a page's aliases via redirects and canonical links.

Only built-in DataFrame operations are used, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.components import find_min_id_components
from callsift.operators.joins import join_skewed
from callsift.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query between the first "://" and the fragment.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only so that the tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?i)^\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table for :func:`filter_urls` from ``(verdict, host, path)`` tuples."""
    rule_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1, numPartitions=1).select(
        F.explode(rule_array).alias("rule")
    )
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def extract_declared_links(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the ``source`` and absolute ``target`` of every canonical link and meta refresh tag.

    Pages with a null or empty URL or HTML produce no rows.
    """
    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_HEAD_TAGS_PATTERN), 1), "")
    tags_df = pages.select(
        F.col(url).alias("source"), F.explode_outer(tags).alias("tag")
    )
    reference = F.when(
        _extract_attribute("rel").rlike(r"(?i)\bcanonical\b"),
        _extract_attribute("href"),
    ).when(
        F.lower(_extract_attribute("http-equiv")) == "refresh",
        F.regexp_extract(_extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1),
    )
    decoded = F.trim(F.replace(reference, F.lit("&amp;"), F.lit("&")))
    return (
        tags_df.select("source", decoded.alias("reference"))
        .filter((F.col("reference") != "") & F.col("source").contains("://"))
        .select(
            "source", _resolve_url(F.col("source"), F.col("reference")).alias("target")
        )
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` to every row of ``pages``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches URLs on its
    host or any subdomain whose path starts with the rule's path. The longest match applies, and
    ties go to allow. ``rule`` is that rule's host and path, or null if none matches.

    ``links`` has the ``source`` and ``target`` URLs of redirects and canonical links. URLs in the
    same connected component are aliases, ignoring link direction, scheme and fragment. A URL with
    no matching rule is blocked if an alias is blocked, unless another alias is explicitly allowed;
    ``alias_rule`` is the inherited rule. All other URLs are allowed.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Rules and links
    with nulls are ignored, as are rules with an unknown verdict. Duplicate rows are preserved, any
    input may be empty, and existing columns with the same names as the added ones are overwritten.
    """
    edges_df = materialize(
        links.select([_normalize_url(c).alias(c) for c in ("source", "target")]), "ends"
    )
    page_nodes_df = pages.select(_normalize_url(url).alias("node"))
    link_nodes_df = edges_df.select(F.explode(F.array("source", "target")))
    nodes_df = materialize(
        page_nodes_df.union(link_nodes_df).dropna().distinct(), "addresses"
    )
    matched_df = materialize(_match_rules(nodes_df, rules), "ruled")
    decisions_df = matched_df.join(
        _propagate_alias_rules(matched_df, edges_df), "node", "full"
    )
    decisions_df = materialize(decisions_df, "decisions")

    keyed_pages_df = pages.select(
        F.struct("*").alias("page"), _normalize_url(url).alias("node")
    )
    added_cols = {
        "host": _extract_host(F.col("page")[url]),
        "path": _extract_url_part(F.col("page")[url], 2),
        "rule": F.col("own.rule"),
        "verdict": F.when(~F.coalesce("own.allows", "alias.allows"), BLOCK).otherwise(
            ALLOW
        ),
        "alias_rule": F.when(F.col("own").isNull(), F.col("alias.rule")),
    }
    passthrough_cols = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    output_cols = [
        value.alias(name) for name, value in (passthrough_cols | added_cols).items()
    ]
    return keyed_pages_df.join(decisions_df, "node", "left").select(output_cols)


def _match_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``node`` with its highest-priority rule as ``own``.

    Uses equi-joins on host suffixes and path prefixes. Each URL generates one candidate prefix per
    distinct path length among its host's rules, rather than one per rule.
    """
    valid_rules_df = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).dropna(
        subset=["host", "path"]
    )
    grouped_rules = valid_rules_df.groupBy(
        _ascii_lower("host").alias("suffix"), F.col("path").alias("prefix")
    )
    rules = materialize(
        grouped_rules.agg(F.max(F.col("verdict") == ALLOW).alias("allows")), "rules"
    )
    prefix_lengths_df = rules.groupBy("suffix").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_host_depth = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1

    node_url = F.concat(F.lit("://"), "node")
    parsed_df = nodes.select(
        "node",
        _extract_host(node_url).alias("host"),
        _extract_url_part(node_url, 2).alias("path"),
    )
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_host_depth + 1))
    )
    suffixes_df = parsed_df.select(
        "node", "path", F.explode(F.array_distinct(suffixes)).alias("suffix")
    )
    prefixes_df = (
        join_skewed(suffixes_df, prefix_lengths_df, ["suffix"], ["node"])
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("path"))
        .select("node", "suffix", F.left("path", "length").alias("prefix"))
    )
    matched_df = join_skewed(prefixes_df, rules, ["suffix", "prefix"], ["node"])
    rule_name = F.concat("suffix", "prefix")
    ranked_rule = F.struct(
        F.length(rule_name), F.struct("allows", rule_name.alias("rule")).alias("own")
    )
    return matched_df.groupBy("node").agg(F.max(ranked_rule)["own"].alias("own"))


def _propagate_alias_rules(matched_df: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's rule as ``alias``. Allow overrides block."""
    components_df = materialize(find_min_id_components(links), "aliases")
    component_rules_df = (
        components_df.join(matched_df, "node")
        .groupBy("component")
        .agg(F.max("own").alias("alias"))
    )
    return components_df.join(
        materialize(component_rules_df, "strongest"), "component"
    ).select("node", "alias")


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _extract_host(url: Column | str) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def _normalize_url(url: str) -> Column:
    """Strip the scheme and fragment and lowercase the host. Return null if there is no host."""
    return F.when(
        _extract_host(url) != "",
        F.concat(
            _extract_host(url), _extract_url_part(url, 2), _extract_url_part(url, 3)
        ),
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_attribute(name: str) -> Column:
    value = F.regexp_extract("tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""
    origin = F.regexp_extract(base, "^(.*?://[^/?#]*)", 1)
    base_path = _extract_url_part(base, 2)
    path, query_and_fragment = (
        F.regexp_extract(reference, "(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(base_path, "(?s)^(.*)/", 1)
    merged_path = (
        F.when(path == "", base_path)
        .when(path.startswith("/"), path)
        .otherwise(F.concat(base_dir, F.lit("/"), path))
    )
    scheme = F.substring_index(base, ":", 1)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat_ws(":", scheme, reference))
        .otherwise(
            F.concat(origin, _remove_dot_segments(merged_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(
                segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
            )
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
