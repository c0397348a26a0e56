import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm.filters import quality, views
from halfstar.llm.queries.filters import quality_scores
from halfstar.scale.frames import create_small_df
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    generate_words,
    fit_logistic_regression,
    generate_text,
    sigmoid,
    read_table_rows,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING, lang STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_held_out_sample_predictions_are_accurate_and_calibrated(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = quality_scores(spark, data_dir).collect()
    held_out = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    assert sum(row.predicted == label for row, label in held_out) >= 0.98 * len(
        held_out
    )
    assert sum((row.score - label) ** 2 for row, label in held_out) <= 0.01 * len(
        held_out
    )


def test_page_view_learns_unlabelled_sources_from_content_view_pseudo_labels(spark):
    rng = random.Random(0)

    def generate_low_quality_text():
        """Return upper-case prose whose layout is indistinguishable from high-quality text."""
        return generate_text(rng, 60).upper()

    labelled = [
        (
            n,
            generate_text(rng, 60) if n % 2 else generate_low_quality_text(),
            "mixed",
            "en",
        )
        for n in range(400)
    ]
    unlabelled = [
        (n, generate_low_quality_text(), "spam", "en") for n in range(400, 600)
    ]
    unlabelled += [
        (n, generate_text(rng, 60), "library", "en") for n in range(600, 800)
    ]
    labels_df = create_small_df(spark, [(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    model = quality.train(
        create_small_df(spark, labelled + unlabelled, DOCS_SCHEMA),
        labels_df,
        exchanges=2,
    )
    assert [counts["page"] for counts in model.pseudo_labels] == [400, 400]

    ambiguous_text = generate_text(rng, 40) + " " + generate_text(rng, 20).upper()
    same_text_df = create_small_df(
        spark,
        [(0, ambiguous_text, "spam", "en"), (1, ambiguous_text, "library", "en")],
        DOCS_SCHEMA,
    )
    spam_row, library_row = (
        quality.with_quality_score(same_text_df, model).orderBy("doc_id").collect()
    )
    assert spam_row.score + 0.2 < library_row.score


def test_filter_handles_edge_case_rows_and_invalid_labels(spark):
    rng = random.Random(1)
    # Synthetic low-quality text: pipe-separated words, like a navigation menu.
    texts = [
        generate_text(rng, 50) if n % 2 else " | ".join(generate_words(rng, 50))
        for n in range(80)
    ]
    rows = [(n, text, None, "en") for n, text in enumerate(texts)]
    rows += [
        *rows[:2],
        (None, generate_text(rng, 50), "a", None),
        (80, generate_text(rng, 20_000), None, None),
    ]
    rows += [(81, None, None, None), (82, "", "a", "en"), (83, " \n", "a", "en")]
    labels = [(n, n % 2) for n in range(60)]
    labels += [(1, 0), (None, 1), (61, None), (62, 7), (81, 1), (999, 0)]
    docs_df = with_conflicting_columns(create_small_df(spark, rows, DOCS_SCHEMA))
    docs_df = docs_df.withColumns(
        {"score": docs_df["lang"], "label": docs_df["lang"], "page": docs_df["lang"]}
    )
    model = quality.train(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), exchanges=1
    )

    filtered_df = quality.filter_by_quality(docs_df, model)
    actual = filtered_df.collect()
    assert filtered_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_conflicting_columns_preserved(actual)
    assert sorted(row.doc_id or 0 for row in actual) == [0, 1, *range(1, 80, 2), 80]


def test_non_null_text_scores_one_half_without_labels(spark):
    docs_df = create_small_df(
        spark, [(1, "Some text.", "a", "en"), (2, None, "a", "en")], DOCS_SCHEMA
    )
    model = quality.train(
        docs_df, create_small_df(spark, [], LABELS_SCHEMA), exchanges=1
    )
    scores = [
        row.score
        for row in quality.with_quality_score(docs_df, model)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx([0.5, 0.0])


def test_training_and_scoring_handle_empty_corpus(spark):
    docs_df = create_small_df(spark, [], DOCS_SCHEMA)
    model = quality.train(
        docs_df, create_small_df(spark, [(1, 1)], LABELS_SCHEMA), exchanges=1
    )
    assert quality.with_quality_score(docs_df, model).collect() == []


def held_out_accuracy(spark, make_row):
    """Train on 600 `(text, source)` rows with alternating labels and return accuracy on 200 more."""
    rows = [(n, *make_row(n % 2), "en") for n in range(800)]
    labels_df = create_small_df(spark, [(n, n % 2) for n in range(600)], LABELS_SCHEMA)
    model = quality.train(
        create_small_df(spark, rows[:600], DOCS_SCHEMA), labels_df, exchanges=0
    )
    scored_rows = quality.with_quality_score(
        create_small_df(spark, rows[600:], DOCS_SCHEMA), model
    ).collect()
    return np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in scored_rows])


def scramble_text(rng, text):
    """Replace lower-case letters with random consonants, preserving the text's layout."""
    return re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)


def test_learns_labels_determined_by_keywords(spark):
    rng = random.Random(2)
    keywords_by_label = [["bademigo", "kalefiti"], ["gomideba", "tifileka"]]

    def make_row(label):
        return (
            f"{generate_text(rng, 30)} {rng.choice(keywords_by_label[label])} {generate_text(rng, 30)}",
            "a",
        )

    assert held_out_accuracy(spark, make_row) >= 0.98


def test_learns_to_reject_scrambled_text(spark):
    rng = random.Random(3)

    def make_row(label):
        return (
            generate_text(rng, 60)
            if label
            else scramble_text(rng, generate_text(rng, 60))
        ), "a"

    assert held_out_accuracy(spark, make_row) >= 0.98


def test_learns_labels_determined_by_high_cardinality_host(spark):
    rng = random.Random(4)

    def make_row(label):
        return "The same text.", f"host{2 * rng.randrange(40) + label}.example"

    assert held_out_accuracy(spark, make_row) >= 0.98


def reference_co_training_scores(
    views_by_name, labels, train_mask, calibration_mask, n_rounds
):
    """Score every document using dense matrices and a plain log-odds vector for each view."""
    ones = np.ones(len(labels))
    unlabelled_mask = ~(train_mask | calibration_mask)
    slot_state = {}
    log_odds = {}

    def fit_predict(columns, mask, penalty, prior=0.0):
        features = np.column_stack(columns)
        return features @ fit_logistic_regression(
            features[mask], labels[mask], penalty, prior
        )

    def calibrate_log_odds():
        return [
            fit_predict([ones, logits], calibration_mask, 1, [0, 1])
            for logits in log_odds.values()
        ]

    for name, view in views_by_name.items():
        penalty, (used_slots, col_idx) = quality.PENALTIES[name], np.unique_inverse(
            view.slots.columns
        )
        slot_state[name] = np.zeros((len(labels), len(used_slots)))
        slot_state[name][
            np.repeat(range(len(labels)), view.slots.lengths), col_idx
        ] = view.slots.values
        numeric_logits = fit_predict(
            [view.numbers], train_mask, penalty, views.PRIOR_WEIGHTS[name]
        )
        features = np.column_stack([ones, numeric_logits, slot_state[name]])
        weights = fit_logistic_regression(
            features[train_mask], labels[train_mask], penalty
        )
        slot_state[name], log_odds[name] = (
            slot_state[name],
            weights[2:],
        ), features @ weights

    for _ in range(n_rounds):
        votes = [
            np.sign(logits) * (sigmoid(np.abs(logits)) >= 0.9)
            for logits in calibrate_log_odds()
        ]
        for name, own_votes, other_votes in zip(
            views_by_name, votes, votes[::-1], strict=True
        ):
            (features, weights), penalty = slot_state[name], quality.PENALTIES[name]
            pseudo_label_mask = (
                unlabelled_mask & (other_votes != 0) & (other_votes != -own_votes)
            )
            sample_weights = train_mask + pseudo_label_mask * min(
                1, train_mask.sum() / max(pseudo_label_mask.sum(), 1)
            )
            for _ in range(quality.STEPS_PER_EXCHANGE):
                logits = log_odds[name]
                gradient = (
                    sample_weights
                    * (np.where(train_mask, labels, other_votes > 0) - sigmoid(logits))
                    @ features
                )
                hessian_bound = (
                    sample_weights
                    * np.tanh(logits / 2)
                    / (2 * logits)
                    * features.sum(axis=1)
                    @ features
                )
                step = (gradient - penalty * weights) / (hessian_bound + penalty)
                weights += step
                log_odds[name] = logits + features @ step

    prior_log_odds = np.log(
        (labels[calibration_mask].sum() + 1)
        / ((1 - labels[calibration_mask]).sum() + 1)
    )
    return sigmoid(
        fit_predict(
            [ones, *calibrate_log_odds()], calibration_mask, 1, [-prior_log_odds, 1, 1]
        )
    )


def test_scores_match_dense_co_training_reference(spark):
    rng = random.Random(5)
    words = generate_words(rng, 40)
    true_labels = np.arange(400) % 2

    def make_row(doc_id, label):
        text = " ".join(rng.choices(words, [1 + label] * 20 + [2 - label] * 20, k=20))
        return (
            doc_id,
            text,
            rng.choices("abc", [1, 3, 20] if label else [20, 3, 1])[0],
            None,
        )

    docs_df = create_small_df(
        spark, [make_row(*pair) for pair in enumerate(true_labels)], DOCS_SCHEMA
    ).repartition(3)
    labels_df = create_small_df(spark, [(n, n % 2) for n in range(160)], LABELS_SCHEMA)
    model = quality.train(docs_df, labels_df, exchanges=2, confidence=0.9)
    assert min(model.pseudo_labels[0].values()) > 10

    inputs_df = docs_df.orderBy("doc_id").select(
        F.xxhash64("doc_id"), *views.view_input_columns(model.metadata)
    )
    id_hashes, *view_inputs = (
        column.combine_chunks()
        for column in inputs_df.toDF("a", "b", "c").toArrow().columns
    )
    view_columns = zip(
        quality.PENALTIES, views.extract(model.characters, *view_inputs), strict=True
    )
    views_by_name = {
        name: views.View.read(name, column) for name, column in view_columns
    }
    calibration_mask = np.isin(range(400), np.argsort(id_hashes[:160])[3::4])
    expected = reference_co_training_scores(
        views_by_name,
        true_labels,
        (np.arange(400) < 160) & ~calibration_mask,
        calibration_mask,
        2,
    )
    actual = quality.with_quality_score(docs_df, model).orderBy("doc_id").collect()
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-3)


def test_training_releases_sample_memory(spark, monkeypatch):
    calls = []
    original_release = quality.release_freed_memory
    monkeypatch.setattr(
        quality, "release_freed_memory", lambda: calls.append(original_release())
    )
    docs_df = create_small_df(
        spark, [(1, generate_text(random.Random(0), 30), "web", "en")], DOCS_SCHEMA
    )
    quality.train(docs_df, create_small_df(spark, [(1, 1)], LABELS_SCHEMA), exchanges=0)
    assert len(calls) == 1
