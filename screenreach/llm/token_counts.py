"""Count SentencePiece tokens with a two-tier lookup, without shuffling pre-tokens.

The first tier is a small broadcast hash table of token counts for frequent pre-tokens. Misses
fall back to a per-worker cache, and only cache misses are encoded.
"""

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, substring

from screenreach.llm.arrays import to_binary_array, flatten, sum_segments
from screenreach.llm.piece_model import PieceModel, piece_model
from screenreach.llm.pre_tokens import (
    MAX_KEY_BYTES,
    WorkerCache,
    sanitise_text,
    split,
    compute_cache_keys,
)
from screenreach.llm.runtime import make_blockwise_udf

BLOCK_BYTES = 1 << 20

# The table uses 17 bytes per slot, or 4.5 MB in total.
SLOT_BITS = 18

# Sample size for estimating frequent pre-tokens. A poor sample affects speed, not accuracy.
SAMPLED_TEXTS = 4096
SAMPLED_CHARACTERS = 4096


@dataclass(frozen=True)
class LengthTable:
    """Direct-mapped table from pre-token to token count. Compares full keys, so hits are exact."""

    fronts: np.ndarray
    backs: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_frequent(cls, model: PieceModel, texts: pa.Array) -> "LengthTable":
        """Build a table from ``texts``, keeping the most frequent pre-token on slot collisions."""
        data, offsets = flatten(model.prepare(texts))
        bounds, _ = split(data, offsets, model.cuts)
        pre_tokens, counts = to_binary_array(data, bounds).value_counts().flatten()
        data, bounds = flatten(pre_tokens)
        slots, key_heads, key_tails = compute_cache_keys(data, bounds, SLOT_BITS)
        ranked = np.argsort(-counts.to_numpy(), kind="stable")
        ranked = ranked[np.diff(bounds)[ranked] <= MAX_KEY_BYTES]
        used_slots, first_indices = np.unique(slots[ranked], return_index=True)
        selected = ranked[first_indices]
        table = cls(
            *[
                np.zeros(1 << SLOT_BITS, dtype)
                for dtype in (np.uint64, np.uint64, np.uint8)
            ]
        )
        table.fronts[used_slots], table.backs[used_slots] = (
            key_heads[selected],
            key_tails[selected],
        )
        table.lengths[used_slots] = [
            len(model.encode_alone(pre_token.decode()))
            for pre_token in pre_tokens.take(selected).tolist()
        ]
        return table

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, or 0 on a miss."""
        slots, key_heads, key_tails = compute_cache_keys(data, bounds, SLOT_BITS)
        is_hit = (self.fronts[slots] == key_heads) & (self.backs[slots] == key_tails)
        return (self.lengths[slots] * is_hit).astype(np.int64)


@lru_cache(maxsize=2)
def _get_worker_cache(proto: bytes) -> WorkerCache:
    model = piece_model(proto)
    return WorkerCache(lambda pre_token: len(model.encode_alone(pre_token)), pa.int64())


def _count(proto: bytes, table: LengthTable, texts: pa.Array) -> pa.Array:
    model = piece_model(proto)
    data, offsets = flatten(model.prepare(texts))
    bounds, pre_token_offsets = split(data, offsets, model.cuts)
    lengths = table.look_up(data, bounds)
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = _get_worker_cache(proto).encode_all(
        to_binary_array(data, bounds).take(misses)
    )
    return pa.array(sum_segments(lengths, pre_token_offsets))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``n_bytes`` and ``n_tokens``, matching the sentencepiece library's count.

    No BOS or EOS token is added, and special token strings are treated as plain text. Null or
    empty texts have no tokens, and long texts are not truncated. Duplicate rows and null ids are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    proto = Path(model_path).read_bytes()
    texts_df = docs.select("doc_id", sanitise_text())
    sample_df = (
        texts_df.sample(min(1.0, SAMPLED_TEXTS / max(texts_df.count(), 1)), seed=0)
        .select(substring("text", 1, SAMPLED_CHARACTERS))
        .limit(2 * SAMPLED_TEXTS)
    )
    table = LengthTable.of_frequent(
        piece_model(proto), sample_df.toArrow()[0].combine_chunks()
    )
    broadcast = spark.sparkContext.broadcast((proto, table))
    count_udf = make_blockwise_udf(
        spark, lambda block: _count(*broadcast.value, block), "long", BLOCK_BYTES
    )
    n_bytes = octet_length("text").cast("long")
    return texts_df.select(
        "doc_id", n_bytes.alias("n_bytes"), count_udf("text").alias("n_tokens")
    )
