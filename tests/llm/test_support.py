import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.dedup.sieve import split_shared_records
from halfstar.llm.support import logistic, sparse_logistic
from halfstar.llm.support.arrays import lengths_to_offsets, make_records
from halfstar.llm.support.batches import pieces, with_computed_columns
from halfstar.llm.support.components import connected_components
from halfstar.llm.support.sparse import SparseRows
from halfstar.llm.support.steps import bounded_sample, store
from halfstar.llm.support.words import Words, shingle_sets
from halfstar.scale.frames import create_small_df
from tests.llm.helpers import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\t\n\x00\x1f\xa0", max_size=60), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=12), max_size=6),
    st.integers(1, 7),
)
def test_shingle_set_overlaps_match_word_ngram_overlaps(sequences, width):
    tokenized = Words.of(pa.array(map(" ".join, sequences), pa.string()))
    shingles, sizes = shingle_sets(tokenized.hashes(), tokenized.counts, width)
    actual = [
        set(part.tolist())
        for part in np.split(shingles, lengths_to_offsets(sizes)[1:])[:-1]
    ]
    expected = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in sequences
    ]
    assert sizes.tolist() == list(map(len, expected))
    for actual_set, expected_set in zip(actual, expected, strict=True):
        assert [len(actual_set & other) for other in actual] == [
            len(expected_set & other) for other in expected
        ]


def test_batch_splitting_bounds_chunk_size_and_preserves_rows():
    texts = ["x" * 40, None, "x" * 500, "", *["x" * 30] * 20]
    chunks = list(pieces([pa.record_batch({"text": texts})], limit=100))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert all(
        sum(len(text or "") for text in chunk["text"].to_pylist()[:-1]) <= 100
        for chunk in chunks
    )


def test_hot_key_is_forwarded_once_and_still_matches_other_owners():
    owners = np.arange(1, 2001, 2)
    batch = make_records(key=np.where(owners > 1, 7, 8), owner=owners)
    shared, unresolved = split_shared_records(batch)
    assert (len(shared), sorted(unresolved["key"])) == (999, [7, 8])

    other_batch = make_records(key=np.array([7, 8, 9]), owner=np.array([5001, 1, 5001]))
    assert split_shared_records(np.concatenate([unresolved, other_batch]))[
        0
    ].tolist() == [(7, 5001)]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-80, 80), st.booleans()), max_size=6),
    st.integers(1, 500),
)
def test_logistic_regression_converges_from_overconfident_initial_weights(
    rows, n_copies
):
    log_odds, labels = np.array(rows * n_copies).reshape(-1, 2).T
    features = logistic.with_intercept(log_odds)
    weights = logistic.fit(features, labels, 1.0, prior=(0, 1))
    gradient = features.T @ (labels - logistic.sigmoid(features @ weights)) - (
        weights - (0, 1)
    )
    assert np.abs(gradient).max() <= 1e-3 * max(len(labels), 1)


def test_computed_columns_overwrite_same_named_columns_and_preserve_others(spark):
    df = spark.sql("SELECT 'ab' AS text, 1 AS N, map('k', 2) AS `a.b`, 3 AS _0")
    result_df = with_computed_columns(
        df, lambda texts: [Words.of(texts).counts], ["text"], "n BIGINT"
    )
    assert result_df.first().asDict() == {
        "text": "ab",
        "a.b": {"k": 2},
        "_0": 3,
        "n": 1,
    }


def test_store_restores_session_config_on_failure(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(Exception, match="on purpose"):
        store(spark.range(1).select(F.raise_error("on purpose").cast("int").alias("n")))
    assert spark.conf.get(conf_key) == "false"


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        store(spark.range(0, 5000, 1, n)) for n in (1, 5)
    )
    assert len(bounded_sample(single_partition, "id", 100).collect()) == 100
    assert (
        bounded_sample(single_partition, "id", 100).collect()
        == bounded_sample(multi_partition, "id", 100).collect()
    )


def test_connected_components_handle_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 400)),
    ]
    edges += [(50, 50), (51, None), (None, 52), (60, 61), (61, 60), (60, 61)]
    actual = connected_components(
        create_small_df(spark, edges, "a BIGINT, b BIGINT")
    ).collect()
    expected = (
        dict.fromkeys(range(1, 40), 0)
        | dict.fromkeys([*range(101, 400), 999], 100)
        | {61: 60}
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())


@pytest.mark.parametrize("width", [0, 3, 400])
def test_weighted_sparse_fit_matches_dense_fit_on_repeated_rows(width):
    rng = np.random.default_rng(width)
    dense = rng.random((200, width)) * (rng.random((200, width)) < 0.1)
    labels = rng.integers(0, 2, 200)
    sample_weights = rng.integers(1, 4, 200)
    blocks = [
        SparseRows(
            np.nonzero(block)[1], block[block != 0], np.count_nonzero(block, axis=1)
        )
        for block in np.split(dense, [1, 120])
    ]
    repeated_features = logistic.with_intercept(dense).repeat(sample_weights, axis=0)
    expected = logistic.fit(repeated_features, labels.repeat(sample_weights), 0.3)
    actual = sparse_logistic.fit(blocks, width, labels, sample_weights, 0.3)
    assert actual == pytest.approx(expected, abs=1e-3)
