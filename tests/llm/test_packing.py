"""Test bin completion against exhaustive search, and packing against the tokenizers library."""

import random
import struct
import zlib
from collections import Counter
from itertools import islice, product
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from screenreach.llm import queries, token_ids
from screenreach.llm.bin_completion import best_fit_decreasing, pack_bins
from screenreach.llm.packing import (
    assemble_sequences,
    tokenise_into_pieces,
    pack_pieces,
)
from screenreach.llm.runtime import resolve_tokenizer_path
from screenreach.llm.token_ids import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    count_by_columns,
)


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    return min(
        compute_min_bins(
            lengths[1:], capacity, (*loads[:i], load + lengths[0], *loads[i + 1 :])
        )
        for i, load in enumerate((*loads, 0))
        if load + lengths[0] <= capacity
    )


def assert_packs(bins, lengths, capacity):
    assert Counter(length for bin_items in bins for length in bin_items) == Counter(
        lengths
    )
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def test_search_finds_the_optimum_where_best_fit_does_not():
    rng, improved_count = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([19, 20, 31])
        max_length = rng.choice([capacity // 2, capacity // 2, capacity])
        lengths = [
            rng.randint(3, max_length) for _ in range(rng.choice([0, 1, 7, 8, 9]))
        ]
        bins = pack_bins(lengths, capacity, steps=10**6)
        assert_packs(bins, lengths, capacity)
        assert len(bins) == compute_min_bins(sorted(lengths, reverse=True), capacity)
        improved_count += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert improved_count > 3


@pytest.mark.parametrize("steps", [0, 1, 50, 900, 20_000])
def test_search_packs_all_items_when_step_limit_is_reached(steps):
    lengths = random.Random(1).choices(range(20, 50), k=600)
    bins = pack_bins(lengths, 100, steps)
    assert_packs(bins, lengths, 100)
    assert len(bins) <= len(best_fit_decreasing(lengths, 100))


def compute_reference_pieces(rows, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(2)
    fragments = [*"aBsé ßµª'.,!-|<1\n\x0b\x1ć İΣ", "'re", "<|endoftext|>", "the"]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    pieces_df = tokenise_into_pieces(
        create_corpus_df(spark, rows), resolve_tokenizer_path(name), capacity=32
    )
    assert count_by_columns(pieces_df) == Counter(
        compute_reference_pieces(rows, resolve_tokenizer_path(name), 32)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        EDGE_CASE_ROWS + [(n, generate_text(n, n % 30)) for n in range(300)],
        [(1, "a b")] * 3000,
    ],
)
def test_sequences_contain_every_piece_at_its_offset(spark, rows):
    pieces_df = tokenise_into_pieces(
        create_corpus_df(spark, rows),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        64,
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", pieces_df["start"]), 64, group_size=200
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == count_by_columns(pieces_df)
    assert all(len(ids) <= 4 * 64 for ids in sequences.values())
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in packed_rows).values(), default=0)
        < 300
    )
    for row in packed_rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_job_uses_near_minimum_sequence_count(spark, sample_dir):
    rows = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = compute_reference_pieces(
        rows, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 2048
    )
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        len({row.sequence_id for row in packed_rows})
        < sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_encoder_still_caches_new_words_after_many_distinct_words():
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(queries.PACKING_TOKENIZER)).read_bytes()
    )
    words = map("".join, product("abcdefghij", repeat=6))
    encoder.encode(pa.array([" ".join(islice(words, 400_000))]))
    new_batch = pa.array([" ".join(islice(words, 1000))])
    expected_ids = encoder.encode(new_batch)[0].tolist()
    cache_misses, original_merge = [], encoder._merge
    encoder._merge = lambda word: cache_misses.append(word) or original_merge(word)
    assert encoder.encode(new_batch)[0].tolist() == expected_ids
    assert len(cache_misses) < 10


@pytest.mark.parametrize("slot_bits", [2, 12])
def test_encoder_handles_cache_slot_collisions_and_overflow(monkeypatch, slot_bits):
    monkeypatch.setattr(token_ids, "SLOT_BITS", slot_bits)
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    rng = random.Random(3)
    encoder = TextEncoder(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)
    for length in range(300):
        text = "".join(rng.choices([*"xQé字7\0,\x0b   ", "understanding"], k=length))
        expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected_ids
