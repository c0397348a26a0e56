"""Save the tuned model and use it for batch scoring."""

from pyspark.sql import DataFrame

from halfstar.operators.catalog import GenreCatalog, filter_valid_ratings
from halfstar.operators.diagnostics import list_parameters
from halfstar.operators.effects import fit
from halfstar.operators.tuning import select_best_shrinkage, sweep_shrinkage
from halfstar.scale.scratch import scratch_scope
from halfstar.sources.models import model_from_version, load_model, save_model
from halfstar.sources.versions import VersionContent, VersionedFolder


def save_tuned_model(
    ratings: DataFrame, movies: DataFrame, tuning: DataFrame, model_folder: str
) -> DataFrame:
    """Fit on `ratings` with the shrinkage that performs best on `tuning`, and save the model.

    Returns the model's parameters as read back from `model_folder`.
    """
    spark = ratings.sparkSession
    train = filter_valid_ratings(ratings)
    with scratch_scope(spark):
        best_lam = select_best_shrinkage(
            sweep_shrinkage(train, filter_valid_ratings(tuning), movies=movies)
        )
        version = save_model(spark, fit(train, best_lam, movies=movies), model_folder)
    return list_parameters(model_from_version(version))


def score_ratings(
    model_folder: str, movies: DataFrame, df: DataFrame, output: str
) -> DataFrame:
    """Score `df` with the saved model, then publish and return the `predictions` table.

    `df` must have `user_id` and `movie_id` columns; a rating is not required.
    """
    spark = df.sparkSession
    with scratch_scope(spark):
        predictions_df = load_model(spark, model_folder).predict(
            GenreCatalog(movies).model_rows(df)
        )
        version = VersionedFolder(spark, output).publish(
            VersionContent({"predictions": predictions_df})
        )
    return version.read("predictions")
