"""Rule-based URL blocking that propagates to aliases of the same content.

Redirects and canonical links group addresses into equivalence classes, the connected components of
the link graph. A URL that matches a rule gets that rule's action. Any other URL inherits the action
of its class, where an explicit allow takes precedence over a block.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.filters.urls import address, host, path
from halfstar.llm.support.components import connected_components, replace_with_roots
from halfstar.llm.support.steps import attach, store
from halfstar.scale.frames import create_small_df

ALLOW, BLOCK = "allow", "block"


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Create an `(action, rule)` DataFrame from pairs such as `("block", "example.com/ads/")`."""
    return create_small_df(spark, rules, "action STRING, rule STRING")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, links: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `decided_by` to a DataFrame with a `url` column.

    `rules` has `(action, rule)`, where a rule is a host followed by a path prefix and matches that
    host and its subdomains. The longest matching rule wins; ties go to allow, then to the
    lexicographically greatest rule. `links` has `(url, target)` for redirects and canonical links,
    as returned by `urls.extract_alias_links`; its endpoints need not be in `pages`. `decided_by` is
    `rule`, `alias` or `default`.

    A URL that is null or lacks `://` gets an empty host and path, no aliases and the `default`
    verdict. Rules and links containing nulls are ignored, and an unknown action raises `ValueError`.
    Duplicate rows are preserved, empty input returns no rows, and the added columns overwrite
    existing columns of the same name.
    """
    links = store(links.select("url", "target").dropna()).df
    endpoints_df = links.select(F.explode(F.array("url", "target")).alias("url"))
    matches_df = _with_best_rule(
        pages.select("url").dropna().unionByName(endpoints_df), rules
    )
    edges_df = links.withColumns({column: address(column) for column in links.columns})
    components = connected_components(edges_df)
    normalised_df = matches_df.withColumn("class", address("url"))
    clustered_df = store(
        replace_with_roots(normalised_df.dropna(subset="class"), "class", components)
    ).df

    class_action = F.when(F.bool_or(F.col("action") == ALLOW), ALLOW).otherwise(BLOCK)
    class_actions_df = (
        clustered_df.dropna(subset="action")
        .groupBy("class")
        .agg(class_action.alias("inherited"))
    )
    verdicts_df = clustered_df.join(store(class_actions_df).df, "class").select(
        "url",
        "rule",
        F.coalesce("action", "inherited").alias("verdict"),
        F.when(F.isnull("action"), "alias").otherwise("rule").alias("decided_by"),
    )
    parsed_pages_df = pages.withColumns({"host": host("url"), "path": path("url")})
    return attach(parsed_pages_df, verdicts_df, url=F.col("url")).withColumns(
        {
            "verdict": F.coalesce("verdict", F.lit(default)),
            "decided_by": F.coalesce("decided_by", F.lit("default")),
        }
    )


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `(url, rule, action)` per distinct URL, using host suffixes as the join key."""
    rule_url = F.concat(F.lit("://"), "rule")
    parsed_rules = rules.select("action", "rule").dropna()
    parsed_rules = store(
        parsed_rules.withColumns({"domain": host(rule_url), "prefix": path(rule_url)}),
        labels=F.max(F.size(F.split("domain", r"\."))),
        unknown=F.max(F.when(~F.col("action").isin(ALLOW, BLOCK), F.col("action"))),
    )
    if parsed_rules.totals["unknown"] is not None:
        raise ValueError(
            f"a rule must allow or block, not {parsed_rules.totals['unknown']!r}"
        )

    parsed_urls_df = urls.select(
        "url", host("url").alias("host"), path("url").alias("path")
    )
    max_labels = parsed_rules.totals["labels"] or 1
    suffixes_df = parsed_urls_df.withColumn(
        "ending", F.explode(_host_suffixes("host", max_labels))
    )
    is_match = (F.col("ending") == F.col("domain")) & F.startswith("path", "prefix")
    priority = F.struct(F.length("rule"), F.col("action") == ALLOW, "rule", "action")
    best_df = (
        suffixes_df.join(parsed_rules.df, is_match, "left")
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    return best_df.select("url", "best.rule", "best.action")


def _host_suffixes(host_col: str, max_labels: int) -> Column:
    """Return an array of the host's distinct domain suffixes with 1 to `max_labels` labels."""
    suffixes = (
        F.substring_index(host_col, ".", -n_labels)
        for n_labels in range(1, max_labels + 1)
    )
    return F.array_distinct(F.array(*suffixes))
