"""A quality classifier co-trained on two `views` of a document (Blum and Mitchell, COLT 1998).

One logistic regression uses the text content, and the other only the page metadata. Both are first
fitted on the labelled sample. In each co-training round (an exchange), each model pseudo-labels the
unlabelled documents it is confident about, and the other model trains on them. Both are calibrated,
and finally blended, on a held-out split of the labelled sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.filters import views
from halfstar.llm.filters.characters import CharacterModel
from halfstar.llm.filters.labels import MAX_LABELLED_ROWS, sample_labels
from halfstar.llm.filters.view_model import CALIBRATION_PENALTY, ViewModel
from halfstar.llm.filters.views import N_HASH_BUCKETS, View
from halfstar.llm.support import logistic
from halfstar.llm.support.batches import sum_over_batches, with_computed_columns
from halfstar.llm.support.memory import release_freed_memory
from halfstar.llm.support.steps import store_result, temp_column_name
from halfstar.scale.scratch import scratch_scope

# Feature scales differ: content features are small ratios, page features are flags and logarithms.
PENALTIES = {"content": 0.1, "page": 3.0}
# Hold out every Nth labelled document for calibration.
CALIBRATION_EVERY = 4
STEPS_PER_EXCHANGE = 2

_PARTNER = {"content": "page", "page": "content"}

ViewModels = dict[str, ViewModel]


@dataclass(frozen=True)
class QualityModel:
    """A calibrated model per view, with `blend` weights for an intercept and the two views' log-odds.

    `pseudo_labels` records how many pseudo-labels each view received in each co-training round.
    """

    metadata: tuple[str, ...]
    characters: CharacterModel
    of_views: ViewModels
    blend: np.ndarray
    pseudo_labels: list[dict[str, int]]


def train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    exchanges: int = 3,
    confidence: float = 0.98,
    max_labelled: int = MAX_LABELLED_ROWS,
) -> QualityModel:
    """Co-train on all `docs`, seeded with at most `max_labelled` `quality` labels from `labels`.

    `metadata` lists categorical columns, where null is its own category; other columns are ignored.
    Texts are not truncated, and null texts are treated as empty. Labelled examples are deduplicated
    by `doc_id`. With no labels or no documents, the model predicts 0.5 for every text.
    """
    spark = docs.sparkSession
    char_model = CharacterModel.learn(docs)
    features_df = with_computed_columns(
        docs.select("doc_id", *views.view_input_columns(metadata)).toDF(
            "doc_id", "text", "page"
        ),
        partial(views.extract, char_model),
        ["text", "page"],
        views.VIEWS_SCHEMA,
        drop=["text"],
    )
    with scratch_scope(spark):
        sample_df = sample_labels(labels, "quality", max_labelled)
        training_df = store_result(
            spark, lambda: features_df.join(sample_df, "doc_id", "left")
        )
        model = QualityModel(
            tuple(metadata), char_model, *_co_train(training_df, exchanges, confidence)
        )
    # Release the memory freed by the labelled sample, which later steps of the application need.
    release_freed_memory()
    return model


def with_quality_score(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add or replace `column` with the probability that the full document is high quality.

    A text that is null or has no words scores 0. Identical rows get identical scores, all other
    columns pass through, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array, pages: pa.StructArray) -> list[np.ndarray]:
        features = _read_views(views.extract(model.characters, texts, pages))
        probs = logistic.sigmoid(
            _stack_view_log_odds(model.of_views, features) @ model.blend
        )
        return [probs * np.asarray(pages.field("has_words"))]

    return with_computed_columns(
        docs,
        score_batch,
        views.view_input_columns(model.metadata),
        f"`{column}` DOUBLE",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    score_col = temp_column_name()
    return (
        with_quality_score(docs, model, score_col)
        .where(F.col(score_col) >= min_score)
        .drop(score_col)
    )


@dataclass(frozen=True)
class _LabelledSet:
    seen: dict[str, View]
    labels: np.ndarray

    def calibrated(self, models: ViewModels) -> ViewModels:
        return {
            name: model.calibrated(self.seen[name], self.labels)
            for name, model in models.items()
        }

    def blend(self, models: ViewModels) -> np.ndarray:
        """Fit the blend weights.

        The prior assumes independent views: the sum of their log-odds minus the base rate's.
        """
        base_log_odds = np.log((self.labels.sum() + 1) / ((1 - self.labels).sum() + 1))
        log_odds = _stack_view_log_odds(models, self.seen)
        return logistic.fit(
            log_odds, self.labels, CALIBRATION_PENALTY, (-base_log_odds, 1, 1)
        )


def _co_train(
    training_df: DataFrame, exchanges: int, confidence: float
) -> tuple[ViewModels, np.ndarray, list[dict[str, int]]]:
    unlabelled_df = training_df.where(F.isnull("label")).select(*PENALTIES)
    train_set, calibration_set = _split_labelled_sample(training_df)

    models = {
        name: ViewModel.fit(
            train_set.seen[name], train_set.labels, penalty, views.PRIOR_WEIGHTS[name]
        )
        for name, penalty in PENALTIES.items()
    }
    pseudo_label_counts = []
    for _ in range(exchanges):
        teachers = calibration_set.calibrated(models)
        for _ in range(STEPS_PER_EXCHANGE):
            models, counts = _run_co_training_step(
                models, teachers, confidence, train_set, unlabelled_df
            )
        pseudo_label_counts.append(counts)
    models = calibration_set.calibrated(models)
    return models, calibration_set.blend(models), pseudo_label_counts


def _read_views(columns: Sequence[pa.StructArray]) -> dict[str, View]:
    return {
        name: View.read(name, column)
        for name, column in zip(PENALTIES, columns, strict=True)
    }


def _stack_view_log_odds(models: ViewModels, features: dict[str, View]) -> np.ndarray:
    return logistic.with_intercept(
        *(model.log_odds(features[name]) for name, model in models.items())
    )


def _split_labelled_sample(training_df: DataFrame) -> list[_LabelledSet]:
    """Collect the labelled sample and split it into training and calibration sets."""
    example_agg = F.max(F.struct("label", *PENALTIES)).alias("example")
    examples_df = training_df.dropna(subset="label").groupBy("doc_id").agg(example_agg)
    sample = examples_df.select(
        F.xxhash64("doc_id").alias("draw"), "example.*"
    ).toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    is_held_out = np.arange(1, len(sample) + 1) % CALIBRATION_EVERY == 0

    def to_labelled_set(split: pa.Table) -> _LabelledSet:
        features = _read_views([split[name].combine_chunks() for name in PENALTIES])
        return _LabelledSet(features, np.asarray(split["label"]))

    return [
        to_labelled_set(sample.take(order[~is_held_out])),
        to_labelled_set(sample.take(order[is_held_out])),
    ]


def _run_co_training_step(
    models: ViewModels,
    teachers: ViewModels,
    confidence: float,
    train_set: _LabelledSet,
    unlabelled_df: DataFrame,
) -> tuple[ViewModels, dict[str, int]]:
    """Update both views in one pass. Pseudo-labels are weighted to never outweigh the true labels."""
    evidence_fn = partial(_compute_pseudo_label_evidence, models, teachers, confidence)
    totals = sum_over_batches(
        unlabelled_df, evidence_fn, len(models) * (1 + 2 * N_HASH_BUCKETS)
    )
    updated_models, counts = {}, {}
    for (name, model), total in zip(
        models.items(), np.split(totals, len(models)), strict=True
    ):
        counts[name] = int(total[0])
        pseudo_weight = min(1.0, len(train_set.labels) / max(counts[name], 1))
        evidence = model.evidence(train_set.seen[name], train_set.labels)
        updated_models[name] = model.improved(
            evidence + pseudo_weight * total[1:].reshape(evidence.shape)
        )
    return updated_models, counts


def _compute_pseudo_label_evidence(
    models: ViewModels,
    teachers: ViewModels,
    confidence: float,
    *columns: pa.StructArray,
) -> np.ndarray:
    """Return, for each view, the count and evidence of the pseudo-labels from the other view."""
    features = _read_views(columns)
    probs = {
        name: logistic.sigmoid(teacher.log_odds(features[name]))
        for name, teacher in teachers.items()
    }
    # 1 for a confident positive, -1 for a confident negative, 0 to abstain.
    votes = {
        name: 1 * (prob >= confidence) - (prob <= 1 - confidence)
        for name, prob in probs.items()
    }
    parts = []
    for name, model in models.items():
        teacher_vote = votes[_PARTNER[name]]
        is_accepted = (teacher_vote != 0) & (teacher_vote != -votes[name])
        parts += [
            [is_accepted.sum()],
            model.evidence(features[name], teacher_vote > 0, is_accepted).ravel(),
        ]
    return np.concatenate(parts)
