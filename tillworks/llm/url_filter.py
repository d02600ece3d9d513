"""URL filtering with allow and block rules on host and path. Blocks propagate to a page's aliases.

Redirects and canonical links mark two URLs as the same page. Aliases are grouped by running connected components over
those links, so a blocked page cannot bypass the filter under another URL. Only built-in Spark functions are used.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tillworks.llm.columns import let, text_or_empty
from tillworks.llm.components import connected_components
from tillworks.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HTML_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_URL_ATTRIBUTE_VALUE = r"""\s*=\s*["']?([^"'\s>]+)"""
_CANONICAL_LINK = rf"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref{_URL_ATTRIBUTE_VALUE}"""
_META_REFRESH = rf"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl{_URL_ATTRIBUTE_VALUE}"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, rule) pairs such as ``("block", "example.com/en/")``."""
    rows = array(*(struct(lit(verdict), lit(rule)) for verdict, rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(rows.cast("array<struct<verdict: string, rule: string>>"))
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base``. Return null for empty, fragment-only and non-HTTP(S) links."""
    origin = regexp_extract(base, "(?s)^.*?://[^/?#]*", 0)
    absolute_url = (
        when(link.rlike("(?i)^https?://"), link)
        .when((link == "") | link.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .when(link.startswith("//"), concat(substring_index(base, "//", 1), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, extract_path(base), link))
        .otherwise(
            concat(
                origin,
                regexp_extract(extract_path(base), "(?s)^(.*)/", 1),
                lit("/"),
                link,
            )
        )
    )
    return let(absolute_url, _remove_dot_segments)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        # Always keep the first three segments: the scheme, the empty segment inside "//" and the host.
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(3)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    location = regexp_replace(regexp_extract(url, "^[^?#]*", 0), r"/(\.\.?)\z", "/$1/")
    segments = aggregate(
        split(location, "/"), array().cast("array<string>"), apply_segment
    )
    cleaned = concat(array_join(segments, "/"), regexp_extract(url, "(?s)[?#].*", 0))
    return when(url.contains("/."), cleaned).otherwise(url)


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh target as absolute URLs, ignoring HTML comments."""
    patterns = (_CANONICAL_LINK, _META_REFRESH)
    stripped_html = regexp_replace(html, _HTML_COMMENT, "")
    links = let(
        stripped_html,
        lambda markup: array(
            *(regexp_extract(markup, pattern, 1) for pattern in patterns)
        ),
    )
    return array_compact(
        transform(
            links, lambda link: resolve_url(url, replace(link, lit("&amp;"), lit("&")))
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str | None = "html",
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row of ``pages``.

    ``rules`` has ``verdict`` and ``rule`` columns. A rule is a host plus a path prefix, such as ``net/es/``, and also
    matches subdomains of that host. The longest matching rule takes precedence, and ties resolve to allow.

    Aliases come from the pages' ``html`` and from ``redirects`` (two columns of absolute URLs). URLs are compared
    without scheme or fragment. A page with no matching rule is blocked if a rule blocks any of its aliases, crawled or
    not, and ``blocked_alias`` is the lexicographically smallest such alias. Otherwise it is allowed. An explicit allow
    is never overridden by an alias, and does not propagate to aliases.

    A URL that is null or lacks ``://`` is allowed, with an empty host and path, no rule and no alias. Duplicate rows
    are preserved. Other columns and rules containing nulls are ignored.
    """
    page_url = text_or_empty(url)
    aliases = (
        extract_alias_urls(page_url, text_or_empty(html))
        if html
        else array().cast("array<string>")
    )
    parsed = materialize(
        pages.select(
            col(key).alias("key"),
            extract_host(page_url).alias("host"),
            extract_path(page_url).alias("path"),
            _normalize_url(page_url).alias("node"),
            transform(aliases, _normalize_url).alias("aliases"),
        )
    )
    edges = parsed.select("node", explode("aliases"))
    if redirects is not None:
        edges = edges.union(
            redirects.toDF("source", "target").select(
                *map(_normalize_url, map(col, ("source", "target")))
            )
        )
    node_url = concat(lit("://"), "node")
    components = connected_components(edges).withColumns(
        {"host": extract_host(node_url), "path": extract_path(node_url)}
    )

    matches = materialize(
        _match_rules(
            parsed.select("host", "path").union(components.select("host", "path")),
            rules,
        )
    )
    blocked_nodes = components.join(
        matches.filter(col("verdict") == BLOCK), ["host", "path"]
    )
    blocked_components = materialize(
        blocked_nodes.groupBy("component").agg(F.min("node").alias("blocked_alias"))
    )
    return (
        parsed.join(matches, ["host", "path"], "left")
        .join(
            components.join(blocked_components, "component").select(
                "node", "blocked_alias"
            ),
            "node",
            "left",
        )
        .select(
            col("key").alias(key),
            "host",
            "path",
            "rule",
            coalesce(
                "verdict", when(isnull("blocked_alias"), ALLOW).otherwise(BLOCK)
            ).alias("verdict"),
            when(isnull("rule"), col("blocked_alias")).alias("blocked_alias"),
        )
    )


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to host, path and query for use as a join key. Return null if it has no host."""
    return when(
        extract_host(url) != "",
        concat(extract_host(url), regexp_extract(url, "://[^/?#]*([^#]*)", 1)),
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on host suffixes and return the best ``rule`` and its ``verdict`` for each matched ``host`` and ``path``."""
    rule_url = concat(lit("://"), "rule")
    when_valid = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    verdict = when_valid.otherwise(
        raise_error(concat(lit("A verdict must be allow or block, not "), "verdict"))
    )
    rules = rules.dropna(subset=["verdict", "rule"]).select(
        verdict.alias("verdict"),
        "rule",
        extract_host(rule_url).alias("domain"),
        extract_path(rule_url).alias("prefix"),
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    precedence = struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    return (
        urls.filter("host != ''")
        .withColumn("domain", explode(expr(host_suffixes)))
        .join(rules, "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
