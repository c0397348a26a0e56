import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from halfstar.llm.queries.tables import SCHEMAS
from halfstar.llm.queries.training import load_standard_vocabulary
from halfstar.scale.frames import create_small_df
from tests.llm.helpers import (
    generate_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        table = create_small_df(spark, rows, SCHEMAS[name]).toArrow()
        pq.write_table(table, data_dir / f"{name}.parquet")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each stage's output for a synthetic corpus covering every stage."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: generate_text(rng, 200) for n in range(60)}
    texts |= {n: " | ".join(generate_words(rng, 100)) for n in range(100, 120)}
    passage = " ".join(split_words(texts[2])[20:90])
    texts |= {
        200: texts[0],
        201: texts[1] + " The end.",
        202: f"{generate_text(rng, 150)}\n{passage}",
    }
    texts |= {
        300: None,
        301: "",
        302: generate_text(rng, 20_000),
        None: generate_text(rng, 100),
    }
    rows = [
        (n, text, None, rng.choice(["a", "b", None]), len(text or ""))
        for n, text in texts.items()
    ]
    write_tables(
        spark, data_dir, labels=[(n, int(n < 100), 0) for n in range(0, 120, 2)]
    )

    docs_df = with_conflicting_columns(
        create_small_df(spark, [*rows, rows[5]], SCHEMAS["documents"])
    )
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(data_dir)).write.parquet(str(data_dir / name))
        docs_df = spark.read.parquet(str(data_dir / name))
        results[name] = docs_df.collect()
    return results


def get_dropped_ids(before, after):
    assert not Counter(after) - Counter(before)
    return sorted(row.doc_id for row in (Counter(before) - Counter(after)).elements())


def test_drops_low_quality_and_blank_documents(stages):
    assert get_dropped_ids(stages["input"], stages["quality"]) == [
        *range(100, 120),
        300,
        301,
    ]


def test_drops_exact_duplicates_near_duplicates_and_repeated_rows(stages):
    assert get_dropped_ids(stages["quality"], stages["near_duplicates"]) == [
        5,
        200,
        201,
    ]


def test_removes_only_later_occurrence_of_repeated_passage(stages):
    before = set(stages["near_duplicates"])
    after = set(stages["repeated_passages"])
    [original], [trimmed] = before - after, after - before
    assert (trimmed.doc_id, split_words(trimmed.text)) == (
        202,
        split_words(original.text)[:150],
    )
    assert trimmed.n_chars == len(trimmed.text)


def test_mixture_samples_unmodified_documents_at_most_twice(stages):
    assert set(stages["mixture"]) <= set(stages["repeated_passages"])
    assert max(Counter(stages["mixture"]).values()) == 2


def test_tokenizes_every_mixture_row(stages):
    token_ids = (
        load_standard_vocabulary()
        .encode(pa.array(row.text for row in stages["mixture"]))
        .to_pylist()
    )
    encoded = zip(stages["mixture"], token_ids, strict=True)
    expected = Counter((row.doc_id, tuple(ids), len(ids)) for row, ids in encoded)
    assert (
        Counter((row.doc_id, tuple(row.ids), row.n_tokens) for row in stages["tokens"])
        == expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, documents=[], labels=[])
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens_df.columns, tokens_df.collect()) == (
        ["doc_id", "source", "ids", "n_tokens"],
        [],
    )
