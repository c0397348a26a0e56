import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.dedup import set_join, skip_index
from halfstar.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    with_duplicate_clusters,
)
from halfstar.llm.dedup.overlaps import Tile, count_overlaps
from halfstar.llm.dedup.threshold import Threshold
from halfstar.llm.queries.dedup import (
    NEAR_DUPLICATE_CLASSES_SQL,
    near_duplicate_classes,
)
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    generate_words,
    create_docs_df,
    with_conflicting_columns,
    split_words,
)


def generate_corpus() -> list[tuple]:
    """Generate edited copies, a chain of edits, shuffled boilerplate, templated text and edge cases."""
    rng = random.Random(0)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 1)
            )
        return words

    original, revision = generate_words(rng, 120), generate_words(rng, 80)
    boilerplate_lines = [generate_words(rng, 25) for _ in range(6)]
    numbered_words = [f"w{n}" for n in range(104)]
    templates = [generate_words(rng, 60) for _ in range(2)]
    sequences = [
        *(apply_random_edits(original, rng.randint(0, 4)) for _ in range(150)),
        *(revision := apply_random_edits(revision, 1) for _ in range(25)),
        *(sum(rng.sample(boilerplate_lines, rng.randint(2, 5)), []) for _ in range(80)),
        *(generate_words(rng, rng.randint(1, 60)) for _ in range(40)),
        *(
            templates[0] + [f"a{n}.{pos}" for pos in range(rng.randint(1, 14))]
            for n in range(50)
        ),
        *(templates[1] + [f"b{n}.{pos}" for pos in range(9)] for n in range(10)),
        *(numbered_words[:length] for length in (104, 84, 67)),
        long_doc := generate_words(rng, 60_000),
        apply_random_edits(long_doc, 300),
        original + generate_words(rng, 500),
    ]
    texts = [" ".join(words) for words in sequences]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
    ]
    texts += ["ha " * 90, "ha " * 5]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        *rows[:9],
        (7, texts[30]),
        (None, texts[31]),
        (None, "no id"),
        (None, "No ID"),
    ]


def brute_force(rows, percent, width):
    """Return `(doc_id, text, n_shingles, component_id, n_links)` rows and each row's cluster."""
    sequences = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in sequences
    ]
    clusters = [frozenset([n]) for n in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    component_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    results = zip(rows, map(len, shingle_sets), component_ids, n_links, strict=True)
    return [(*row, *computed_values) for row, *computed_values in results], clusters


@pytest.fixture
def small_tiles_and_lists(monkeypatch):
    monkeypatch.setattr(set_join, "TILE_WEIGHT", 2000)
    monkeypatch.setattr(skip_index, "ENTRIES_PER_CHUNK", 6)


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (45, 2)])
def test_clusters_and_link_counts_match_brute_force(
    spark, small_tiles_and_lists, percent, width
):
    docs = with_conflicting_columns(create_docs_df(spark, generate_corpus()))
    actual = with_duplicate_clusters(
        docs.withColumn("n_links", docs["text"]), percent / 100, width
    )
    columns = ["doc_id", "text", "n_shingles", "component_id", "n_links"]
    assert_same_rows(
        actual.select(columns), brute_force(generate_corpus(), percent, width)[0]
    )
    assert_conflicting_columns_preserved(actual.collect())


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, small_tiles_and_lists):
    rows = generate_corpus()
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns

    reference_rows, clusters = brute_force(rows, 80, 5)
    retained_indices = [rows.index(row[:2]) for row in deduplicated_df.collect()]
    expected_clusters = {min(clusters[rows.index(row)]) for row in rows}
    assert sorted(min(clusters[n]) for n in retained_indices) == sorted(
        expected_clusters
    )
    assert all(rows[n][0] == reference_rows[n][3] for n in retained_indices)


def test_empty_input_gives_no_clusters(spark):
    assert with_duplicate_clusters(create_docs_df(spark, [])).collect() == []


def test_clusters_match_sql_on_sample_data(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    clusters = near_duplicate_classes(spark, data_dir)
    assert_matches_sql(clusters, data_dir, NEAR_DUPLICATE_CLASSES_SQL)


@given(st.sets(st.tuples(st.integers(15, 30), st.integers(0, 7), st.integers(0, 20))))
def test_skip_index_probe_matches_all_pairs_comparison(entries):
    threshold = Threshold.of(0.8)
    expected = {
        (min(id_a, id_b), max(id_a, id_b))
        for (size_a, pos_a, id_a), (size_b, pos_b, id_b) in combinations(entries, 2)
        if id_a != id_b
        and threshold.links(min(size_a - pos_a, size_b - pos_b), size_a, size_b)
    }
    assert set(skip_index.probe_posting_list(sorted(entries), threshold)) == expected


SET_FAMILY_STRATEGY = st.lists(
    st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=5
)


@settings(deadline=None)
@given(SET_FAMILY_STRATEGY, SET_FAMILY_STRATEGY)
def test_pivot_based_overlaps_match_intersection_sizes(left_sets, right_sets):
    def build_tile(sets):
        pivot = sets[0]
        shingles_type = pa.list_(pa.int64())
        int_fields = dict.fromkeys(["set_id", "size", "copies"], pa.int64())
        member_type = pa.struct(
            int_fields | {"added": shingles_type, "removed": shingles_type}
        )
        members = [
            (0, len(shingles), 1, list(shingles - pivot), list(pivot - shingles))
            for shingles in sets
        ]
        tile_type = pa.struct({"base": shingles_type, "members": pa.list_(member_type)})
        return Tile.of(pa.scalar((list(pivot), members), tile_type))

    expected = [[len(a & b) for b in right_sets] for a in left_sets]
    assert np.array_equal(
        count_overlaps(build_tile(left_sets), build_tile(right_sets)), expected
    )
