"""Jobs that publish recommendation serving tables and evaluate their quality."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.catalog import filter_valid_ratings
from halfstar.operators.effects import DEFAULT_SHRINKAGE, fit
from halfstar.operators.model import MOVIE, USER, EffectsModel
from halfstar.operators.neighbours import (
    select_best_damping,
    adjusted_prediction,
    compute_damping_curve,
    add_neighbour_stats,
)
from halfstar.operators.personal_lists import personal_lists
from halfstar.operators.ranking_quality import Likes, list_quality, top_lists
from halfstar.operators.recommend import recommend
from halfstar.operators.similarity import similar_movies
from halfstar.scale.frames import session_settings, short_tasks, union_all
from halfstar.scale.identity import fingerprint
from halfstar.scale.scratch import materialize, scratch_scope
from halfstar.scale.skew import lookup
from halfstar.sources.versions import VersionContent, Version, VersionedFolder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def publish_similar_movies(ratings: DataFrame, output: str) -> DataFrame:
    """Publish and return `similar_movies`: each movie's top 10 neighbours by residual similarity."""
    spark = ratings.sparkSession
    train = filter_valid_ratings(ratings)
    with _job_scope(train):
        similar_df = similar_movies(fit(train, DEFAULT_SHRINKAGE, (MOVIE, USER)), train)
        version = VersionedFolder(spark, output).publish(
            VersionContent({"similar_movies": similar_df})
        )
    return version.read("similar_movies")


def publish_personal_predictions(
    ratings: DataFrame, tuning: DataFrame, holdout: DataFrame, output: str
) -> DataFrame:
    """Publish `similar_movies`, `damping_curve` and `predictions` in subfolders.

    Returns `predictions`: each valid holdout rating with `n_neighbours`, the effects model's
    `baseline` and the neighbour-adjusted `prediction`. The model is trained only on `ratings`, and
    the damping is selected only on `tuning`.
    """
    train = filter_valid_ratings(ratings)
    columns = ["user_id", "movie_id", "rating", "ts"]
    eval_df = union_all(
        filter_valid_ratings(df).select(*columns, F.lit(is_tuning).alias("is_tuning"))
        for df, is_tuning in ((tuning, True), (holdout, False))
    )
    with _job_scope(train):
        model = fit(train, DEFAULT_SHRINKAGE, (MOVIE, USER))
        with scratch_scope(ratings.sparkSession):
            similar_version = _publish_table(
                output, "similar_movies", similar_movies(model, train)
            )
        scored_df = materialize(
            add_neighbour_stats(
                eval_df, model, train, similar_version.read("similar_movies")
            )
        ).df
        curve_df = compute_damping_curve(scored_df.where("is_tuning"))
        curve_version = _publish_table(
            output, "damping_curve", curve_df, similar_version.name
        )
        prediction = adjusted_prediction(
            select_best_damping(curve_version.read("damping_curve"))
        ).alias("prediction")
        scored_holdout_df = scored_df.where("NOT is_tuning")
        predictions_df = scored_holdout_df.select(
            *columns, "n_neighbours", "baseline", prediction
        )
        return _publish_table(
            output, "predictions", predictions_df, curve_version.name
        ).read("predictions")


def publish_personal_lists(ratings: DataFrame, output: str) -> DataFrame:
    """Publish `similar_movies` and every user's `personal_lists` in subfolders; return the lists.

    A rerun on the same ratings reuses any table that an earlier run has already published.
    """
    train = filter_valid_ratings(ratings)
    with _job_scope(train):
        model = fit(train, DEFAULT_SHRINKAGE, (MOVIE, USER))
        return _run_personal_lists_stage(model, train, output).read("personal_lists")


def compare_personal_lists(
    ratings: DataFrame, holdout: DataFrame, output: str
) -> DataFrame:
    """Publish the personal lists, then publish and return their metrics as `personal_quality`.

    The lists are built as in `publish_personal_lists`. `list_quality` compares the `personal`
    method with `shrunk`, the same model without the similar-movie adjustment. Both are evaluated on
    the model's users who like an unseen movie in `holdout`, which is not used to build the lists.
    """
    train = filter_valid_ratings(ratings)
    with _job_scope(train):
        model = fit(train, DEFAULT_SHRINKAGE, (MOVIE, USER))
        likes = Likes(
            lookup(
                filter_valid_ratings(holdout), model.tables[USER], "user_id", "semi"
            ),
            train,
        )
        lists_version = _run_personal_lists_stage(model, train, output)
        lists_by_method = {
            "shrunk": recommend(model, train),
            "personal": lists_version.read("personal_lists"),
        }
        lists_df = union_all(
            df.select(F.lit(method).alias("method"), "user_id", "place", "movie_id")
            for method, df in lists_by_method.items()
        )
        eval_lists_df = materialize(lookup(lists_df, likes.users, "user_id", "semi")).df
        quality_df = list_quality(eval_lists_df, likes, list(lists_by_method))
        return _publish_table(
            output, "personal_quality", quality_df, lists_version.name
        ).read("personal_quality")


def compare_top_lists(ratings: DataFrame, holdout: DataFrame, output: str) -> DataFrame:
    """Publish `lists` and their `quality` metrics in subfolders of those names; return `quality`.

    Every user who likes an unseen movie in `holdout` gets a top-10 list from each method. The
    holdout ratings select those users but do not otherwise affect the lists.
    """
    train = filter_valid_ratings(ratings)
    with _job_scope(train):
        likes = Likes(filter_valid_ratings(holdout), train)
        lists_version = _publish_table(
            output, "lists", top_lists(train, likes.users.df)
        )
        quality_version = _publish_table(
            output,
            "quality",
            list_quality(lists_version.read("lists"), likes),
            lists_version.name,
        )
    return quality_version.read("quality")


@contextmanager
def _job_scope(train: DataFrame) -> Iterator[None]:
    """Open a scratch scope that keeps tasks short and deletes shuffle files after each write."""
    spark = train.sparkSession
    with scratch_scope(spark), short_tasks(spark, train.count()):
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            yield


def _run_personal_lists_stage(
    model: EffectsModel, train: DataFrame, output: str
) -> Version:
    def run_stage(name: str, lineage: str, compute: Callable[[], DataFrame]) -> Version:
        folder = VersionedFolder(train.sparkSession, f"{output}/{name}")
        return folder.reuse_or_publish(
            lineage, lambda: VersionContent({name: compute()})
        )

    train_fingerprint = fingerprint(train.select("user_id", "movie_id", "rating"))
    similar_version = run_stage(
        "similar_movies", train_fingerprint, partial(similar_movies, model, train)
    )
    neighbours_df = similar_version.read("similar_movies")
    return run_stage(
        "personal_lists",
        similar_version.name,
        partial(personal_lists, model, train, neighbours_df),
    )


def _publish_table(
    output: str, name: str, df: DataFrame, lineage: str | None = None
) -> Version:
    folder = VersionedFolder(df.sparkSession, f"{output}/{name}")
    return folder.publish(VersionContent({name: df}), lineage)
