import hashlib
import json
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.queries.training import TOKENIZER_FILE, token_digests
from halfstar.llm.training import bpe
from tests.helpers import assert_same_rows, executed_plan
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    read_table_rows,
    create_docs_df,
    with_conflicting_columns,
)

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json"]
# Synthetic inputs on which tokenizer implementations tend to disagree.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's  they'LL!'s 1234 x²",
    "a  <|endoftext|> b<|startoftext|><|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ẞ ǅ e\u0301 \u0301a \u212b 각",
    "no\xa0break\u2003 \x85\x1c\x00\ufeff end  ",
    "日本語のテキスト 👩‍👩‍👧 \U0002ebf0a \ua7cb \u0558b",
    "a" * 5001,
    "".join(random.Random(0).choices("etaoinsr", k=20_000)),
]


@cache
def both(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return bpe.Vocabulary(path), Tokenizer.from_file(str(path))


def reference_encode_decode(name, text):
    _, reference = both(name)
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_matches_reference_tokenizer(name, texts):
    vocab, _ = both(name)
    ids = vocab.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), vocab.decode(ids).to_pylist(), strict=True))
    assert actual == [reference_encode_decode(name, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_texts_match_reference_tokenizer(name):
    assert_matches_reference_tokenizer(name, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("the'sΣé\u0301 \n\xa01!"), max_size=5))
def test_arbitrary_texts_match_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_words_split_only_at_byte_pairs_absent_from_all_tokens():
    vocab, reference = both(TOKENIZER_FILE)
    assert not any("qz" in token for token in reference.get_vocab())
    assert [
        len(fragments)
        for fragments in vocab.fragments(pa.array(["iraqzone", "therefore"]))
    ] == [2, 1]


def test_decode_skips_unknown_and_null_ids():
    vocab, reference = both(TOKENIZER_FILE)
    ids = pa.array([None, [], [320, None, -1, 10**6, 321]], pa.list_(pa.int32()))
    assert vocab.decode(ids).to_pylist() == ["", "", reference.decode([320, 321])]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(both(TOKENIZER_FILE)[1].to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="splits text"):
        bpe.Vocabulary(tmp_path / "other.json")


def test_byte_level_round_trip_preserves_text_and_other_columns(spark):
    vocab, _ = both("byte_bpe_50k.json")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, "long text " * 400_000),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows)).withColumnRenamed(
        "doc_id", "ids"
    )
    actual = bpe.decode(bpe.encode(docs, vocab), vocab, drop=["ids"]).collect()
    assert len(actual) == len(rows)
    assert all(row.decoded == (row.text or "") for row in actual)
    assert_conflicting_columns_preserved(actual)
    assert bpe.round_trip(create_docs_df(spark, []), vocab).collect() == []


def test_token_digests_match_reference_without_shuffle(spark, sample_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        ids, decoded = reference_encode_decode(TOKENIZER_FILE, doc["text"])
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    digests = token_digests(spark, sample_dir)
    assert_same_rows(digests, expected)
    assert "Exchange" not in executed_plan(digests)
