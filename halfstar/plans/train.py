"""End-to-end training pipeline: split the raw files, tune the shrinkage, fit and validate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import diagnostics, evaluation, tuning
from halfstar.operators.effects import fit_family
from halfstar.operators.splits import DEFAULT_SEED, train_test_split
from halfstar.plans.prepare import run_split_stage
from halfstar.sources.models import model_to_content
from halfstar.sources.versions import VersionContent, Version, VersionedFolder

SPLITS = ("train", "test", "validation")


def train_tune_validate(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run all pending stages and return metrics for the `plain` (unregularized) and `final` models.

    Each stage is a `VersionedFolder` under `output` that records its lineage, so a restart reuses
    completed stages, while changed input files or a different seed cause them to be recomputed.

    - `splits`: `train`, `test`, `validation` and `rejected_lines`
    - `tuning`: the shrinkage tuning `curve`, fitted on `train` and evaluated on `test`
    - `model`: the final model, readable by `load_model`, with both models' `scores` on `validation`
      and the unregularized model's `effect_spread` and `genre_histogram`
    """

    def stage_folder(name: str) -> VersionedFolder:
        return VersionedFolder(spark, f"{output}/{name}")

    paths = (ratings_path, movies_path)
    splits_version = run_split_stage(
        stage_folder("splits"), *paths, train_test_split, SPLITS, seed
    )
    tuning_version = stage_folder("tuning").reuse_or_publish(
        splits_version.name, lambda: _tune_shrinkage(splits_version)
    )
    model_version = stage_folder("model").reuse_or_publish(
        tuning_version.name, lambda: _fit_and_validate(splits_version, tuning_version)
    )
    return model_version.read("scores")


def _tune_shrinkage(splits_version: Version) -> VersionContent:
    curve = tuning.sweep_shrinkage(
        splits_version.read("train"), splits_version.read("test")
    )
    best_lam = tuning.select_best_shrinkage(curve)
    return VersionContent(
        {"curve": tuning.tuning_curve_to_df(splits_version.spark, curve)},
        {"lam": best_lam, "n_test": curve[best_lam].n},
    )


def _fit_and_validate(
    splits_version: Version, tuning_version: Version
) -> VersionContent:
    family = fit_family(
        splits_version.read("train"), [0.0, tuning_version.facts["lam"]]
    )
    unregularized_model = family.model(0)
    final_content = model_to_content(family.model(1))
    n_test = F.lit(tuning_version.facts["n_test"]).cast("bigint")
    scores_df = evaluation.compare_models(
        family, ["plain", "final"], splits_version.read("validation")
    ).select(
        "model",
        "lam",
        (F.col("n_train") + n_test + F.col("n")).alias("n_rows"),
        "n_train",
        n_test.alias("n_test"),
        F.col("n").alias("n_validation"),
        "n_missing",
        "rmse",
    )
    report_tables = {
        "scores": scores_df,
        "effect_spread": diagnostics.spread(unregularized_model),
        "genre_histogram": diagnostics.histogram(unregularized_model),
    }
    return VersionContent(final_content.tables | report_tables, final_content.facts)
