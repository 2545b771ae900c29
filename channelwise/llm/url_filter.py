"""URL filtering that propagates block rules to every alias of a page.

Redirects and canonical links form a graph whose connected components are groups of aliases.
A URL that matches a rule gets that rule's verdict, regardless of its aliases. Any other URL is blocked if a
rule blocks one of its aliases and no rule allows one: an explicit allow takes precedence.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from channelwise.functions.columns import alias_columns, unique_column_name
from channelwise.llm.columns import bind_once, null_to_empty
from channelwise.operators.components import connected_components
from channelwise.operators.joins import lookup_join
from channelwise.sources.scratch import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path and query.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*|)"
_TRACKING_PARAM_PATTERN = "[?&](?:utm_[a-z]+|fbclid|gclid)=[^&]*"

# Comments and scripts are also matched, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict``, and the ``alias_rule`` of an inherited block.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The longest
    rule wins, and allow wins ties. A URL that is null or has no ``://`` has an empty host and path, no rule
    and no aliases, and is allowed. Every row of ``pages`` is returned once, with all its columns.

    Args:
        pages: must have a ``url`` column.
        rules: a table of any size with ``host``, ``path`` and ``verdict`` (allow or block). A null path
            matches all paths; a rule without a host or verdict matches nothing.
        aliases: ``url`` and ``target`` pairs, e.g. from ``extract_declared_aliases`` or a crawler's redirects.
            URLs that differ only in scheme, fragment or host case are treated as the same URL.
    """
    normalized_aliases = aliases.select(
        _strip_scheme_and_fragment(null_to_empty("url")).alias("a"),
        _strip_scheme_and_fragment(null_to_empty("target")).alias("b"),
    )
    edges = checkpoint_to_parquet(normalized_aliases.where("a <> b").distinct())
    components = checkpoint_to_parquet(connected_components(edges))
    page_nodes = pages.select(
        _strip_scheme_and_fragment(null_to_empty("url")).alias("node")
    )
    direct_matches = checkpoint_to_parquet(
        _match_best_rules(
            page_nodes.unionByName(components.select("node")).dropna().distinct(), rules
        )
    )

    matches_by_component = components.join(direct_matches, "node").groupBy("component")
    blocked_components = matches_by_component.agg(
        *alias_columns(spared="bool_or(allows)", alias_rule="min(rule)")
    ).where("NOT spared")
    inherited_blocks = lookup_join(
        components, blocked_components, ["component"], "inner", spread_by="node"
    )
    node_rules = direct_matches.join(
        inherited_blocks.select("node", "alias_rule"), "node", "full"
    )

    join_key = unique_column_name(pages, "node")
    match_column = unique_column_name(pages, "found")
    rule_lookup = node_rules.select(
        col("node").alias(join_key),
        struct("rule", "allows", "alias_rule").alias(match_column),
    )
    joined = lookup_join(
        pages.withColumn(join_key, _strip_scheme_and_fragment(null_to_empty("url"))),
        rule_lookup,
        [join_key],
    )
    rule, allows, alias_rule = (
        col(match_column)[name] for name in ("rule", "allows", "alias_rule")
    )
    columns = {
        "host": extract_host(null_to_empty("url")),
        "path": extract_path(null_to_empty("url")),
        "rule": rule,
        "verdict": when(coalesce(allows, alias_rule.isNull()), ALLOW).otherwise(BLOCK),
        "alias_rule": when(rule.isNull(), alias_rule),
    }
    return joined.withColumns(columns).drop(join_key, match_column)


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh redirect in the pages' ``html``."""
    tags = array_remove(
        regexp_extract_all(null_to_empty("html"), lit(_HEAD_TAG_PATTERN), 1), ""
    )
    raw_link = concat(
        *(
            regexp_extract("tag", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    links = (
        pages.select("url", explode(tags).alias("tag"))
        .withColumn("link", raw_link)
        .where("link <> ''")
    )
    target = _resolve_url(col("url"), replace("link", lit("&amp;"), lit("&")))
    return links.where(col("url").contains("://")).select("url", target.alias("target"))


def infer_url_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for URL variants that sites commonly redirect to a canonical page.

    The target omits any ``www.`` or ``m.`` host prefix, tracking parameters and index file name. Use these
    aliases as a fallback when no crawler redirect log is available.
    """
    url = null_to_empty("url")
    host = regexp_replace(extract_host(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    path = regexp_replace(extract_path(url), r"/index\.(?:html?|php)\z", "/")
    stripped_query = regexp_replace(
        regexp_extract(url, _URL_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
    )
    query = regexp_replace(stripped_query, "^&", "?")
    target = concat(substring_index(url, "://", 1), lit("://"), host, path, query)
    return pages.select("url", target.alias("target")).where(
        _strip_scheme_and_fragment(url) != _strip_scheme_and_fragment(col("target"))
    )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return translate(
        regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PATTERN, 2)


def _strip_scheme_and_fragment(url: Column) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    normalized_url = concat(
        lit("://"),
        extract_host(url),
        extract_path(url),
        regexp_extract(url, _URL_PATTERN, 3),
    )
    return when(extract_host(url) != "", normalized_url)


def _resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""
    scheme = substring_index(base_url, "://", 1)
    origin = concat(scheme, lit("://"), extract_host(base_url))
    link_path, query_and_fragment = (
        regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = regexp_extract(extract_path(base_url), "(?s)^/(.*/)", 1)
    root_relative_path = substr(link_path, lit(2))
    merged_path = when(link.startswith("/"), root_relative_path).otherwise(
        concat(base_dir, link_path)
    )

    def apply_path_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(merged_path, r"((?:^|/)\.\.?)\z", "$1/"), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_path_segment), "/"
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(scheme, lit(":"), link))
        .when(link.startswith("#"), base_url)
        .when(link.startswith("?"), concat(origin, extract_path(base_url), link))
        .otherwise(concat(origin, lit("/"), path, query_and_fragment))
    )


def _match_best_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``allows`` flag for each ``node`` that matches a rule."""
    valid_rules = rules.where(col("verdict").isin(ALLOW, BLOCK)).select(
        translate("host", ascii_uppercase, ascii_lowercase).alias("domain"),
        null_to_empty("path").alias("prefix"),
        (col("verdict") == ALLOW).alias("allows"),
    )
    max_labels = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    def get_domain_suffixes(host: Column) -> Column:
        def take_last_labels(count: Column) -> Column:
            return call_function("substring_index", host, lit("."), -count)

        return array_distinct(
            transform(sequence(lit(1), lit(max_labels)), take_last_labels)
        )

    # Truncate each path to its domain's rule prefix lengths and equi-join, instead of comparing it with every rule.
    prefix_lengths = valid_rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    domains = nodes.withColumn(
        "domain", explode(bind_once(extract_host(col("node")), get_domain_suffixes))
    )
    domains_with_rules = lookup_join(
        domains, prefix_lengths, ["domain"], "inner", spread_by="node"
    )
    path_prefixes = transform(
        "lengths", lambda length: left(extract_path(col("node")), length)
    )
    candidates = domains_with_rules.select(
        "node", "domain", explode(array_distinct(path_prefixes)).alias("prefix")
    )
    matches = lookup_join(
        candidates,
        valid_rules.distinct(),
        ["domain", "prefix"],
        "inner",
        spread_by="node",
    )

    rule = concat("domain", "prefix").alias("rule")
    best_matches = matches.groupBy("node").agg(
        F.max(struct(F.length(rule), "allows", rule)).alias("best")
    )
    return best_matches.select("node", "best.rule", "best.allows")
