"""URL filtering queries on `pages`, and quality and toxicity scoring queries on `documents`."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.filters import quality, toxicity
from halfstar.llm.filters.url_rules import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    create_rules_df,
)
from halfstar.llm.filters.urls import extract_alias_links
from halfstar.llm.queries.tables import read

URL_RULES = [
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on `URL_RULES` and the pages' alias links."""
    pages = read(spark, data_dir, "pages")
    verdicts_df = apply_url_rules(
        pages, create_rules_df(spark, URL_RULES), extract_alias_links(pages)
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "decided_by"
    )


# Equivalent to `url_verdicts` provided that no page is an alias of another.
URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT action, rule, split_part(rule, '/', 1) AS domain, rule[strpos(rule, '/'):] AS prefix
    FROM (VALUES {", ".join(map(str, URL_RULES))}) AS listed(action, rule)
), located AS (
    SELECT page_id,
           coalesce(translate(regexp_extract(url, '://([^/?#]*)', 1),
                              '{ascii_uppercase}', '{ascii_lowercase}'), '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict,
       if(rule IS NULL, 'default', 'rule') AS decided_by
FROM located LEFT JOIN LATERAL (
    SELECT action, rule FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, with a 20% evaluation holdout."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(~_is_held_out()))
    return _select_predictions(quality.with_quality_score(docs, model))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with a 20% evaluation holdout."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(~_is_held_out()))
    return _select_predictions(
        toxicity.with_toxicity_score(
            docs.select("doc_id", "text"), model, drop=["text"]
        )
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )
