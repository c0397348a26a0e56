import random
from collections import Counter
from itertools import cycle

import pytest

from halfstar.llm.queries.training import source_mixture, plan_standard_mixture
from halfstar.llm.training import mixing
from halfstar.scale.frames import session_settings, create_small_df
from tests.helpers import assert_same_rows, largest_task_share
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SOURCES_SCHEMA = "source STRING, source_size BIGINT, weight DOUBLE"


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The budget is 1500 words. `a` is capped at 20, so `b` would get 2/4 of 1480 but is capped at 600.
    sources = [
        ("a", 10, 3.0),
        ("b", 300, 2.0),
        ("c", 390, 1.0),
        (None, 300, 1.0),
        ("e", 0, 5.0),
    ]
    plan = mixing.plan_mixture(create_small_df(spark, sources, SOURCES_SCHEMA), 1.5, 2)
    expected_capped = [("a", 10, 20.0, 2.0), ("b", 300, 600.0, 2.0), ("e", 0, 0.0, 0.0)]
    assert_same_rows(
        plan,
        [*expected_capped, ("c", 390, 440.0, 44 / 39), (None, 300, 440.0, 44 / 30)],
    )


def reference_targets(sizes, weights):
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_targets_match_iterative_redistribution(spark):
    rng = random.Random(0)
    sizes = {f"host{n}": int(rng.lognormvariate(3, 2)) for n in range(200)}
    weights = {source: rng.uniform(0.1, 3) for source in sizes}
    sources = create_small_df(
        spark,
        [(source, sizes[source], weights[source]) for source in sizes],
        SOURCES_SCHEMA,
    )
    actual = dict(
        mixing.plan_mixture(sources, 1.5, 2).select("source", "target").collect()
    )
    assert actual == pytest.approx(reference_targets(sizes, weights))


def test_skewed_source_is_spread_across_partitions(spark, at_scale, fixed_partitions):
    docs = spark.range(0, 32_000, 1, 64).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        "if(id % 10 > 0, 'big', string(id % 70)) AS source",
    )
    plan = create_small_df(
        spark, [("big", 1.0), ("10", 1.0)], "source STRING, rate DOUBLE"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_task_share(mixing.apply_mixture(docs, plan)) < 0.2


def test_source_mixture_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, sample_dir, at_scale, fixed_partitions, capsys
):
    source_mixture(spark, sample_dir).explain("formatted")
    exchanges = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert exchanges and not any("text" in node for node in exchanges)


def test_zero_or_null_weight_gives_zero_target_even_if_other_sources_are_capped(spark):
    sources = create_small_df(
        spark, [("a", 10, 1.0), ("b", 50, 0.0), ("c", 50, None)], SOURCES_SCHEMA
    )
    plan = mixing.plan_mixture(sources, 1.0, 2).select("source", "target")
    assert_same_rows(plan, [("a", 20.0), ("b", 0.0), ("c", 0.0)])


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "\uff5e", "\U0001f600", None]
    sources = create_small_df(
        spark, [(name,) for name in reversed(names)], "source STRING"
    )
    weighted = mixing.with_cyclic_weights(sources, (3, 1, 2))
    assert dict(weighted.collect()) == dict(
        zip(names, [3, 1, 2, 3, 1, 2, 3, 1], strict=True)
    )


def test_mixture_meets_targets_regardless_of_partitioning(spark):
    rows = [(n, "one two three", "abbccc"[n % 6]) for n in range(6000)]
    rows += [
        (None, "no id", "c"),
        (7, None, "b"),
        (8, "", None),
        *[(9, "twice", "a")] * 2,
    ]
    docs = with_conflicting_columns(create_small_df(spark, rows, DOCS_SCHEMA))
    plan = plan_standard_mixture(docs)
    mixed = mixing.apply_mixture(docs, plan)
    actual = mixed.collect()
    assert mixed.columns == docs.columns
    assert_conflicting_columns_preserved(actual)

    expected_counts = Counter()
    for row in mixing.with_copy_counts(docs.repartition(5), plan).collect():
        assert row.copies - int(row.rate) in (0, 1) and row.copies <= 2
        expected_counts[row[:3]] += row.copies
    assert Counter(row[:3] for row in actual) == +expected_counts
    for source in plan.collect():
        n_sampled_words = sum(
            len(split_words(row.text)) for row in actual if row.source == source.source
        )
        assert n_sampled_words == pytest.approx(source.target, rel=0.04)


def test_empty_input_gives_empty_mixture(spark):
    docs = create_small_df(spark, [], DOCS_SCHEMA)
    assert mixing.apply_mixture(docs, plan_standard_mixture(docs)).collect() == []


def test_source_mixture_word_counts_and_targets_match_reference(spark, sample_dir):
    actual = source_mixture(spark, sample_dir).collect()
    docs = read_table_rows(sample_dir, "documents")
    doc_sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    assert {row.doc_id: row.size for row in actual} == doc_sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    assert all(row.target <= 2 * row.source_size for row in actual)
    targets = {row.source: row.target for row in actual}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(doc_sizes.values()))
    source_sizes = dict(sorted({(row.source, row.source_size) for row in actual}))
    weights = dict(zip(source_sizes, cycle((3, 1, 2))))
    assert targets == pytest.approx(reference_targets(source_sizes, weights))
