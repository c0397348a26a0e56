"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORIGIN_PATTERN = r"^([^/?#]*//[^/?#]*)"
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_\w*|fbclid|gclid)(=|$)"
# Also match comments and scripts, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return F.translate(
        _extract_or_empty(url, r"://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if there is no `://`."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def address(url: Column | str) -> Column:
    """Strip the scheme, default port, fragment and tracking parameters; null if there's no host."""
    params = F.split(_extract_or_empty(url, r"://[^?#]*\?([^#]*)"), "&")
    filtered_params = F.filter(
        params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    return F.concat(
        F.nullif(F.regexp_replace(host(url), r":(80|443)$", ""), F.lit("")),
        F.coalesce(F.nullif(path(url), F.lit("")), F.lit("/")),
        F.lit("?"),
        F.array_join(filtered_params, "&"),
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return `(url, target)` for each canonical link and meta refresh redirect in `html`.

    Relative targets are resolved against `url`. Rows with null `html` produce no links.
    """
    tags = pages.select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(_TAG_PATTERN))).alias("tag")
    )
    tag = F.col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    refresh_url = _extract_or_empty(
        _extract_attribute(tag, "content"),
        r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
    )
    target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_url
    )
    unescaped = F.trim(F.replace(target, F.lit("&amp;"), F.lit("&")))
    links = tags.select("url", unescaped.alias("target")).where(F.col("target") != "")
    absolute_links = links.withColumn(
        "target", _to_absolute_url(F.col("target"), F.col("url"))
    )
    return absolute_links.withColumn("target", _remove_dot_segments(F.col("target")))


def _extract_or_empty(text: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = _extract_or_empty(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""")
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def _to_absolute_url(target: Column, base_url: Column) -> Column:
    origin = _extract_or_empty(base_url, _ORIGIN_PATTERN)
    base_dir = F.concat(
        origin, _extract_or_empty(path(base_url), r"(?s)^(.*)/"), F.lit("/")
    )
    prefix = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(target.startswith("//"), _extract_or_empty(base_url, r"^([^/?#]*)//"))
        .when(target.startswith("/"), origin)
        .when(target.startswith("?"), _extract_or_empty(base_url, r"^([^?#]*)"))
        .when(target.startswith("#"), _extract_or_empty(base_url, r"^([^#]*)"))
        .otherwise(base_dir)
    )
    return F.concat(prefix, target)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(acc, r"/[^/]*$", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    padded_path = F.regexp_replace(path(url), r"(/\.\.?)$", "$1/")
    normalized_path = F.aggregate(
        F.regexp_extract_all(padded_path, F.lit(r"(/[^/]*)")), F.lit(""), apply_segment
    )
    normalized_url = F.concat(
        _extract_or_empty(url, _ORIGIN_PATTERN),
        normalized_path,
        _extract_or_empty(url, r"(?s)([?#].*)"),
    )
    return F.when(url.contains("/."), normalized_url).otherwise(url)
