"""Test encoding, decoding and token counting against the sentencepiece library."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from screenreach.errors import ModelError
from screenreach.llm import piece_codec, queries, token_counts
from screenreach.llm.arrays import flatten
from screenreach.llm.piece_model import PieceModel, piece_model
from screenreach.llm.runtime import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    get_physical_plan,
    generate_text,
    count_by_columns,
)

# Each protobuf fragment overrides one setting when appended to a model file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
WITHOUT_LEADING_SPACE = b"\x1a\x02\x18\x00"

_rng = random.Random(0)
_PARTS = [*"aabet=-_ \n\r1é漢🙂", "   ", "ing", "the", "ст", "\U0010fffd"]
ROWS = [
    *EDGE_CASE_ROWS,
    *[(n, "".join(_rng.choices(_PARTS, k=4 * n))) for n in range(60)],
    *[
        (100 + n, pattern * 301)
        for n, pattern in enumerate([*"a =\n\U0010fffd", "ab", "ин"])
    ],
    (200, generate_text(1, 300).replace(" ", "")),
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.mark.parametrize("chunk_bytes", [61, piece_codec.CHUNK_BYTES])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, model_path, library, chunk_bytes
):
    encoded_df = piece_codec.encode(
        create_corpus_df(spark, ROWS), model_path, ("doc_id", "text"), chunk_bytes
    )
    results = encoded_df.withColumn(
        "decoded", piece_codec.decode(spark, "ids", model_path)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(ROWS)
    assert max(row.n_chunks for row in results) > 2
    for row in results:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_chunked_unigram_encoding_finds_optimal_segmentation(
    spark, model_path, tmp_path
):
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(Path(model_path).read_bytes() + AS_UNIGRAM)
    processor = SentencePieceProcessor(model_file=str(unigram_path))
    rows = [
        (1, generate_text(1, 80)),
        (2, generate_text(2, 80).replace(" ", "")),
        (3, "🙂 x\n" * 40),
    ]
    for row in piece_codec.encode(
        create_corpus_df(spark, rows), str(unigram_path), ("text",), 64
    ).collect():
        best_score = sum(map(processor.get_score, processor.encode(row.text)))
        assert row.n_chunks > 2 and processor.decode(row.ids) == row.text
        assert sum(map(processor.get_score, row.ids)) == best_score


def test_decode_handles_null_control_and_invalid_ids(spark, model_path, library):
    a_id = library.piece_to_id("▁a")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, a_id, 2], "a"),
        ([a_id, lead_byte_id, -1, None, 10**6], "a" + "�" * 4),
    ]
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string").coalesce(
        1
    )
    for row in cases_df.withColumn(
        "text", piece_codec.decode(spark, "ids", model_path)
    ).collect():
        assert row.text == row.expected


def test_rejects_unsupported_model(model_path):
    with pytest.raises(ModelError):
        PieceModel(Path(model_path).read_bytes() + WITHOUT_LEADING_SPACE)


@pytest.mark.parametrize("sampled", [0, 20, 1000])
def test_token_counts_match_sentencepiece_for_any_sample_size(
    spark, model_path, library, monkeypatch, sampled
):
    monkeypatch.setattr(token_counts, "SAMPLED_TEXTS", sampled)
    rows = [*ROWS, (300, "▁marked▁ ▁space")]
    counts_df = token_counts.count_tokens(create_corpus_df(spark, rows), model_path)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_by_columns(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    )


def test_length_table_lookup_requires_exact_pre_token_match(model_path):
    model = piece_model(Path(model_path).read_bytes())
    table = token_counts.LengthTable.of_frequent(
        model, pa.array(["the internationale"])
    )
    pre_tokens = [" the", " the\x00", " th", " internationale", " internationales"]
    assert table.look_up(*flatten(pa.array(pre_tokens))).tolist() == [1, 0, 0, 2, 0]


def test_empty_table(spark, model_path):
    assert piece_codec.encode(create_corpus_df(spark, []), model_path).collect() == []
    assert (
        token_counts.count_tokens(create_corpus_df(spark, []), model_path).collect()
        == []
    )


def test_jobs_match_sentencepiece(spark, sample_dir, library):
    docs = queries.read_documents(spark, sample_dir).collect()
    expected_ids = {row.doc_id: library.encode(row.text) for row in docs}
    encoded_rows = queries.piece_round_trips(spark, sample_dir).collect()
    assert {
        row.doc_id: row.ids for row in encoded_rows if row.round_trip
    } == expected_ids
    counts = count_by_columns(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == Counter(
        (doc_id, len(ids), len(ids) > 4096) for doc_id, ids in expected_ids.items()
    )
