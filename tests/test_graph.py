import random
from itertools import pairwise, product

import pytest

from halfstar.operators import graph
from halfstar.queries import exploration
from halfstar.queries.inputs import QueryInputs
from halfstar.scale.frames import create_small_df
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows


def _create_edges_df(spark, edges):
    return create_small_df(spark, edges, "user_id BIGINT, movie_id BIGINT")


def _read_user_movie_pairs(spark, data_dir):
    ratings = collect_rows(QueryInputs(spark, data_dir).read("ratings"))
    return [row[:2] for row in brute_force.usable(ratings)]


def _make_chain_edges(movies, first_user):
    return [
        (user, movie)
        for user, pair in enumerate(pairwise(movies), first_user)
        for movie in pair
    ]


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_k_core_and_connected_components_match_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    edges = _read_user_movie_pairs(spark, data_dir)
    core_df = exploration.well_supported_core(spark, data_dir)
    assert_same_rows(core_df, brute_force.supported_core(edges, 5))
    components_df = exploration.connected_rating_groups(spark, data_dir)
    assert_same_rows(components_df, brute_force.connected_groups(edges))


def test_k_core_pruning_cascades_along_chain(spark, either_route):
    core_edges = list(product(range(100, 103), range(3)))
    edges = [*core_edges, *_make_chain_edges(range(2, 7), first_user=0), *[(50, 0)] * 9]
    expected = brute_force.supported_core(core_edges, 2)
    assert_same_rows(graph.find_k_core(_create_edges_df(spark, edges), 2), expected)


def test_pruning_long_chain_does_not_rewrite_core_degrees(spark, monkeypatch):
    original_materialize = graph.materialize
    row_counts = []

    def materialize_spy(df, **aggregates):
        table = original_materialize(df, **aggregates)
        row_counts.append(table.n_rows)
        return table

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    core_edges = [
        (user, (user + offset) % 2000)
        for user in range(100, 2100)
        for offset in range(3)
    ]
    edges = [*core_edges, *_make_chain_edges(range(1999, 2011), first_user=0)]
    core_df = graph.find_k_core(_create_edges_df(spark, edges), 2)
    assert_same_rows(core_df, brute_force.supported_core(core_edges, 2))
    assert len(row_counts) > 20 and max(row_counts[3:]) <= 12


def test_k_core_tolerates_loss_of_cache_and_shuffle_output(
    spark, sample_dir, monkeypatch
):
    original_materialize = graph.materialize
    jsc = spark.sparkContext._jsc

    def materialize_with_executor_loss(df, **aggregates):
        table = original_materialize(df, **aggregates)
        block_manager = jsc.sc().env().blockManager()
        jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            block_manager.executorId()
        )
        for rdd_id in list(jsc.getPersistentRDDs()):
            block_manager.master().removeRdd(rdd_id, True)
        return table

    monkeypatch.setattr(graph, "materialize", materialize_with_executor_loss)
    expected = brute_force.supported_core(_read_user_movie_pairs(spark, sample_dir), 5)
    assert_same_rows(exploration.well_supported_core(spark, sample_dir), expected)


def test_k_core_of_random_graph_near_threshold(spark, either_route):
    rng = random.Random(4)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(230)]
    expected = brute_force.supported_core(edges, 3)
    assert 0 < len(expected) < 90
    assert_same_rows(graph.find_k_core(_create_edges_df(spark, edges), 3), expected)


def test_k_core_can_be_empty(spark):
    edges = list(product(range(5), range(5)))[1:]
    assert graph.find_k_core(_create_edges_df(spark, edges)).count() == 0


def test_each_long_chain_forms_one_connected_component(spark):
    shuffled_ids = random.Random(1).sample(range(1000, 1100), 100)
    edges = [
        *_make_chain_edges(range(-150, 150), first_user=1000),
        *_make_chain_edges(shuffled_ids, first_user=0),
    ]
    expected = [(-150, 299, 300, 598), (1000, 99, 100, 198)]
    assert_same_rows(
        graph.find_connected_components(_create_edges_df(spark, edges)), expected
    )


def test_connected_components_of_sparse_graph_with_hub(spark, at_scale):
    rng = random.Random(2)
    edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    edges += [(7, rng.randrange(20)) for _ in range(30)]
    components_df = graph.find_connected_components(_create_edges_df(spark, edges))
    assert_same_rows(components_df, brute_force.connected_groups(edges))
