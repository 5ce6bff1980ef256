"""Column expressions for parsing and normalizing URLs and for extracting the aliases that a page declares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.columns import let
from courtline.llm.documents import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid|msclkid)(=|$)"
# Comments and scripts are matched only to skip the tags inside them.
_HEAD_TAGS_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^<link.*\srel\s*=\s*["']?\s*canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_TARGET_PATTERN = r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]*)"""


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if no ``://``."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path between the host and ``?`` or ``#``; empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return the normalized form of a URL, or null if it has no host.

    Strips the scheme, credentials, default port, trailing dot of the host, tracking parameters and fragment.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443|:)?\z", ""), F.lit("")
    )
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), r"^\?|&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        host,
        F.concat_ws("?", path, F.nullif(F.array_join(query_params, "&"), F.lit(""))),
    )


def infer_redirect_target(normalized_url: Column) -> Column:
    """Infer the usual redirect target by stripping ``www.`` or ``m.``, the index page and the trailing slash."""
    without_prefix = F.regexp_replace(normalized_url, r"^(www|m)\.(?=[^/]*\.)", "")
    without_index = F.regexp_replace(
        without_prefix, r"^([^?]*/)index\.(?:html?|php)(?=\?|\z)", "$1"
    )
    return F.regexp_replace(without_index, r"^([^/]*/[^?]+)/(?=\?|\z)", "$1")


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the page URL ``base`` and return the absolute URL."""
    origin = F.concat(F.lit("http://"), _extract_url_part(base, 1))
    path = extract_path(base)
    base_dir = F.regexp_replace(path, r"/[^/]*\z", "")
    merged_path = F.concat(base_dir, F.lit("/"), F.regexp_extract(link, r"^[^?#]*", 0))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .when((link == "") | link.startswith("#"), base)
        .otherwise(
            F.concat(
                origin,
                _remove_dot_segments(merged_path),
                F.regexp_replace(link, r"^[^?#]*", ""),
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(
        F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)(\.\.?)\z", "$1$2/"), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Extract the absolute target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        link = F.when(
            tag.rlike(_CANONICAL_LINK_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
        )
        link = link.otherwise(F.regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1))
        return let(
            F.replace(link, F.lit("&amp;"), F.lit("&")),
            lambda unescaped: resolve_url(url, unescaped),
        )

    tags = F.regexp_extract_all(
        F.coalesce(html, F.lit("")), F.lit(_HEAD_TAGS_PATTERN), 1
    )
    return F.transform(
        F.filter(
            tags,
            lambda tag: tag.rlike(_CANONICAL_LINK_PATTERN)
            | tag.rlike(_META_REFRESH_PATTERN),
        ),
        extract_target,
    )
