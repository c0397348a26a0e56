"""Load and prepare the tables of a data folder for the analyses."""

from functools import cached_property

from pyspark.sql import DataFrame

from halfstar.operators.catalog import GenreCatalog, filter_valid_ratings
from halfstar.operators.effects import fit
from halfstar.operators.model import EffectsModel
from halfstar.sources.tables import DataFolder


class QueryInputs(DataFolder):
    """Analysis inputs, with the `train`, `tuning` and `holdout` sets filtered to valid ratings."""

    @cached_property
    def train(self) -> DataFrame:
        return filter_valid_ratings(self.read("ratings"))

    @cached_property
    def tuning(self) -> DataFrame:
        return filter_valid_ratings(self.read("tuning_ratings"))

    @cached_property
    def holdout(self) -> DataFrame:
        return filter_valid_ratings(self.read("holdout_ratings"))

    @cached_property
    def events(self) -> DataFrame:
        """The valid feed events, deduplicated."""
        return filter_valid_ratings(self.read("rating_feed")).distinct()

    @cached_property
    def movies(self) -> DataFrame:
        return self.read("movies")

    @cached_property
    def catalog(self) -> GenreCatalog:
        return GenreCatalog(self.movies)

    def model_rows(self, table: str) -> DataFrame:
        """Return a rating table's valid rows with their genres, suitable for repeated reads."""
        return self.catalog.model_rows(filter_valid_ratings(self.read(table)))

    def model(self, lam: float = 0.0) -> EffectsModel:
        """Fit the movie, user and genre effects on `train`."""
        return fit(self.train, lam, movies=self.movies)
