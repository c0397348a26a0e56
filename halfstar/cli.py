"""Command-line interface. Run `python -m halfstar <command> --help` for details on each job."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.neighbours import evaluate_by_neighbour_count
from halfstar.operators.splits import DEFAULT_SEED
from halfstar.plans.audits import publish_bursts, remove_leaked_ratings
from halfstar.plans.explore import explore_dataset
from halfstar.plans.prepare import prepare_dataset
from halfstar.plans.recommendations import (
    compare_personal_lists,
    compare_top_lists,
    publish_personal_lists,
    publish_personal_predictions,
    publish_similar_movies,
)
from halfstar.plans.refresh import refresh_model
from halfstar.plans.report import publish_report_figures
from halfstar.plans.scoring import save_tuned_model, score_ratings
from halfstar.plans.train import train_tune_validate
from halfstar.queries.index import get_analyses
from halfstar.sources.models import load_model
from halfstar.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA, DataFolder
from halfstar.streaming.behaviour import RatingSessions, ReratedPairs
from halfstar.streaming.event_time import EventTimeJob
from halfstar.streaming.feed import FeedJob, read_feed
from halfstar.streaming.ingest import RatingFileIngest, read_arriving_lines
from halfstar.streaming.scoring import DailyErrorMonitor, FeedScorer
from halfstar.streaming.trackers import (
    DailyRatingCounts,
    LatestRatings,
    MovieEffectTracker,
    UnknownEntityTracker,
)

OPTIONS = {
    "--rating-files": {
        "required": True,
        "help": "file, folder or pattern of '::' rating lines",
    },
    "--movie-files": {
        "required": True,
        "help": "file, folder or pattern of '::' catalog lines",
    },
    "--data": {
        "required": True,
        "help": "folder of Parquet tables, as the README lists them",
    },
    "--ratings": {"required": True, "help": "Parquet table of ratings"},
    "--movies": {"required": True, "help": "Parquet table of the catalog"},
    "--feed": {
        "required": True,
        "help": "folder in which Parquet files of events arrive",
    },
    "--model": {"required": True, "help": "folder of the stored model"},
    "--output": {
        "required": True,
        "help": "folder for the results; name it again to resume",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the random splits",
    },
    "--every": {"help": "keep running, and look for news this often, as in '1 minute'"},
    "--in-parts": {
        "action": "store_true",
        "help": "each file is a folder file_name=<name>",
    },
    "--save-as": {"help": "new Parquet folder for the whole result"},
    "name": {
        "choices": sorted(get_analyses()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}

CommandHandler = Callable[[SparkSession, Namespace], DataFrame]
_COMMANDS: dict[CommandHandler, tuple[str, ...]] = {}


def _register_command(*options: str) -> Callable[[CommandHandler], CommandHandler]:
    """Register a function as a subcommand, using its name as the command and docstring as help."""

    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command("--rating-files", "--movie-files", "--output", "--seed")
def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """build development and validation sets from the raw files and save them"""
    prepared_df = prepare_dataset(
        spark, args.rating_files, args.movie_files, args.output, args.seed
    )
    return prepared_df.groupBy("split").count()


@_register_command("--rating-files", "--movie-files", "--output", "--seed")
def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """prepare the development set and run the standard exploratory analyses"""
    return explore_dataset(
        spark, args.rating_files, args.movie_files, args.output, args.seed
    )


@_register_command("--rating-files", "--movie-files", "--output", "--seed")
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """split the raw files, then tune, save and validate the model"""
    return train_tune_validate(
        spark, args.rating_files, args.movie_files, args.output, args.seed
    )


@_register_command("--data", "--output")
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """save the metrics and chart data for the model report"""
    table_names = ("ratings", "movies", "tuning_ratings", "holdout_ratings")
    return publish_report_figures(
        *DataFolder(spark, args.data).read_each(*table_names), args.output
    )


@_register_command("--data", "--model")
def save_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """fit the model with the best shrinkage parameter and save it"""
    tables = DataFolder(spark, args.data).read_each(
        "ratings", "movies", "tuning_ratings"
    )
    return save_tuned_model(*tables, args.model).groupBy("kind", "lam").count()


@_register_command("--model", "--movies", "--ratings", "--output")
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """score a table of user-movie pairs, rated or unrated, with the saved model"""
    return score_ratings(
        args.model, _read_movies(spark, args), _ratings(spark, args), args.output
    )


@_register_command("--data", "--output")
def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """add new feed events to the training data and replace the saved model"""
    table_names = ("ratings", "movies", "rating_feed", "holdout_ratings")
    return refresh_model(
        *DataFolder(spark, args.data).read_each(*table_names), args.output
    )


@_register_command("--ratings", "--output")
def similar(spark: SparkSession, args: Namespace) -> DataFrame:
    """save the ten most similar movies for each movie"""
    return publish_similar_movies(_ratings(spark, args), args.output)


@_register_command("--data", "--output")
def personalise(spark: SparkSession, args: Namespace) -> DataFrame:
    """save hold-out predictions adjusted using similar movies, and report the improvement"""
    tables = DataFolder(spark, args.data).read_each(
        "ratings", "tuning_ratings", "holdout_ratings"
    )
    return evaluate_by_neighbour_count(
        publish_personal_predictions(*tables, args.output)
    )


@_register_command("--ratings", "--output")
def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """save each user's top-10 recommendations, with the rated movie that explains each one"""
    return publish_personal_lists(_ratings(spark, args), args.output)


@_register_command("--data", "--output")
def compare_personal(spark: SparkSession, args: Namespace) -> DataFrame:
    """compare the `recommend` and movie-effect top-10 lists on the hold-out ratings"""
    tables = DataFolder(spark, args.data).read_each("ratings", "holdout_ratings")
    return compare_personal_lists(*tables, args.output)


@_register_command("--data", "--output")
def compare_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    """save top-10 lists from three ranking methods and evaluate them on the hold-out ratings"""
    tables = DataFolder(spark, args.data).read_each("ratings", "holdout_ratings")
    return compare_top_lists(*tables, args.output)


@_register_command("--ratings", "--output")
def bursts(spark: SparkSession, args: Namespace) -> DataFrame:
    """save each movie's activity bursts and the ratings within them"""
    return publish_bursts(_ratings(spark, args), args.output)


@_register_command("--data", "--output")
def audit_leaks(spark: SparkSession, args: Namespace) -> DataFrame:
    """save the tuning and hold-out sets without user-movie pairs leaked from an earlier split"""
    table_names = ("ratings", "movies", "tuning_ratings", "holdout_ratings")
    return remove_leaked_ratings(
        *DataFolder(spark, args.data).read_each(*table_names), args.output
    )


@_register_command("name", "--data", "--save-as")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run one of the built-in analyses"""
    result_df = get_analyses()[args.name](spark, args.data)
    if not args.save_as:
        return result_df
    result_df.write.parquet(args.save_as)
    return spark.read.parquet(args.save_as)


@_register_command("--rating-files", "--output", "--every", "--in-parts")
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """load incoming rating files into a typed table and quarantine invalid lines"""
    lines_df = read_arriving_lines(spark, args.rating_files, in_parts=args.in_parts)
    job = RatingFileIngest(spark, args.output)
    job.start(lines_df, args.every).awaitTermination()
    return job.current()


@_register_command("--feed", "--output", "--every")
def track_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """track daily counts of each rating value in the feed"""
    return _follow(DailyRatingCounts(spark, args.output), spark, args)


@_register_command("--feed", "--ratings", "--output", "--every")
def track_movies(spark: SparkSession, args: Namespace) -> DataFrame:
    """track each movie's effect across the ratings table and the feed"""
    return _follow(MovieEffectTracker(_ratings(spark, args), args.output), spark, args)


@_register_command("--feed", "--ratings", "--output", "--every")
def track_unknown(spark: SparkSession, args: Namespace) -> DataFrame:
    """track users and movies that appear in the feed but not in the ratings table"""
    return _follow(
        UnknownEntityTracker(_ratings(spark, args), args.output), spark, args
    )


@_register_command("--feed", "--ratings", "--output", "--every")
def track_latest(spark: SparkSession, args: Namespace) -> DataFrame:
    """track the latest rating for each user-movie pair"""
    return _follow(LatestRatings(_ratings(spark, args), args.output), spark, args)


@_register_command("--feed", "--model", "--movies", "--output", "--every")
def track_error(spark: SparkSession, args: Namespace) -> DataFrame:
    """track the saved model's daily prediction error on the feed"""
    job = DailyErrorMonitor(
        load_model(spark, args.model), _read_movies(spark, args), args.output
    )
    return _follow(job, spark, args)


@_register_command("--feed", "--model", "--movies", "--output", "--every")
def score_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """score each feed event with the saved model and append the predictions to a table"""
    job = FeedScorer(
        load_model(spark, args.model), _read_movies(spark, args), args.output
    )
    return _follow(job, spark, args)


@_register_command("--feed", "--output", "--every")
def track_sessions(spark: SparkSession, args: Namespace) -> DataFrame:
    """append each user's rating sessions to a table as they end"""
    return _follow(RatingSessions(spark, args.output), spark, args)


@_register_command("--feed", "--output", "--every")
def track_reratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """append a row each time a user re-rates a movie within a day"""
    return _follow(ReratedPairs(spark, args.output), spark, args)


def _ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(RATING_SCHEMA).parquet(args.ratings)


def _read_movies(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(MOVIE_SCHEMA).parquet(args.movies)


def _follow(
    job: FeedJob | EventTimeJob, spark: SparkSession, args: Namespace
) -> DataFrame:
    job.start(read_feed(spark, args.feed), args.every).awaitTermination()
    return job.current()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the session configured by `spark-submit` and show the first result rows."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("halfstar").getOrCreate()
    args.run(spark, args).show(truncate=60)
