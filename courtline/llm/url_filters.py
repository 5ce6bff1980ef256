"""Allow and block rules for URLs, with blocks propagated to every alias of a blocked URL.

A site can evade a blocklist by serving the same page under another URL. Redirects and canonical links connect
these URLs, so the connected components of that graph are the groups of equivalent URLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtline.llm.components import connected_components
from courtline.llm.documents import ascii_lower
from courtline.llm.execution import checkpoint_and_clean_shuffles
from courtline.llm.urls import (
    normalize_url,
    infer_redirect_target,
    extract_declared_aliases,
    extract_host,
    extract_path,
)
from courtline.operators.relational import join_aggregate, create_small_dataframe

ALLOW, BLOCK = "allow", "block"
_RULE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("action", "host", "path")]
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rules DataFrame for :func:`classify_pages` from (action, host, path) tuples."""
    return create_small_dataframe(
        spark, (dict(zip(_RULE_SCHEMA.names, rule)) for rule in rules), _RULE_SCHEMA
    )


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    infer_redirects: bool = True,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and the reason for it.

    ``pages`` has ``page_id``, ``url`` and ``html`` columns. ``redirects`` adds the ``source`` and ``target``
    URLs of redirects observed by the crawler. Crawls rarely record the most common ones, such as ``www.`` to
    the bare host, so those are inferred unless ``infer_redirects`` is False. ``rules`` may be of any size; a rule
    matches its ``host`` and all subdomains if the path starts with its ``path``. The longest rule takes
    precedence, and ties resolve to allow.

    A page that matches a rule gets that rule's ``action``, so an explicit allow always applies. Any other page is
    blocked if a rule blocks one of its aliases, whether or not that alias was crawled, and is allowed
    otherwise. ``alias_group`` is the smallest equivalent URL and ``inherited_rule`` is the propagated rule.

    A null URL, or one without ``://``, has an empty host and path and no aliases. Null or empty HTML has no
    links, and long HTML is not truncated. Rows with null or duplicate ids are classified independently. Rules
    without a host or a known action and redirects with a null source or target are ignored, as are other columns;
    a rule with a null path matches every path. Empty input produces no rows.
    """
    url = F.col("url")
    aliases = F.transform(
        extract_declared_aliases(url, F.col("html")),
        lambda target: normalize_url(target),
    )
    url_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "node": normalize_url(url),
        "aliases": aliases,
    }
    parsed = checkpoint_and_clean_shuffles(
        pages.select(
            "page_id", *(expr.alias(name) for name, expr in url_columns.items())
        )
    )
    edges = parsed.select("node", F.explode("aliases"))
    if infer_redirects:
        edges = edges.union(parsed.select("node", infer_redirect_target(F.col("node"))))
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                normalize_url(F.col("source")), normalize_url(F.col("target"))
            )
        )
    components = connected_components(edges)

    alias_group = F.coalesce("component", "node").alias("alias_group")
    crawled = parsed.join(components, "node", "left").select(
        "page_id", "host", "path", "node", alias_group
    )
    members = components.select(
        F.explode(F.array("node", "component")).alias("node"), F.col("component")
    )
    members = members.union(crawled.select("node", "alias_group")).toDF(
        "node", "alias_group"
    )
    node_url = F.concat(F.lit("://"), "node")
    urls = members.select(
        extract_host(node_url).alias("host"),
        extract_path(node_url).alias("path"),
        "alias_group",
    )
    urls = checkpoint_and_clean_shuffles(
        urls.unionByName(crawled.select(*urls.columns)).distinct()
    )
    rule_matches = checkpoint_and_clean_shuffles(
        _match_best_rules(urls.select("host", "path"), rules)
    )
    blocked_urls = urls.join(
        rule_matches.filter(F.col("action") == BLOCK), ["host", "path"]
    )
    blocked_groups = blocked_urls.groupBy("alias_group").agg(
        F.min("rule").alias("group_rule")
    )

    pages_with_rules = join_aggregate(
        crawled.join(rule_matches, ["host", "path"], "left"),
        blocked_groups,
        ["alias_group"],
    )
    inherited_rule = F.when(F.col("rule").isNull(), F.col("group_rule"))
    verdict = F.coalesce(
        "action", F.when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK)
    ).alias("verdict")
    return pages_with_rules.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        "alias_group",
        inherited_rule.alias("inherited_rule"),
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``action`` for each ``host`` and ``path`` with a match.

    URLs are joined on their parent domains and on path prefixes of the lengths used by those domains' rules.
    This avoids comparing every page with every rule when a domain has thousands of rules.
    """
    rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "action",
        ascii_lower("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    candidates = join_aggregate(
        urls.withColumn("domain", F.explode(domains)),
        prefix_lengths,
        ["domain"],
        "inner",
    )
    prefixes = F.explode(F.transform("lengths", lambda length: F.left("path", length)))
    matches = candidates.withColumn("prefix", prefixes).join(
        rules, ["domain", "prefix"]
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.action")
