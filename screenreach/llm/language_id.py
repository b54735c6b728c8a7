"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from screenreach.errors import ModelError
from screenreach.llm.arrays import (
    iter_block_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    to_struct_array,
    sum_segments,
)
from screenreach.llm.runtime import make_blockwise_udf
from screenreach.scratch import configure_workers

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BLOCK_BYTES = 1 << 17

# Together, these limit the broadcast matrix to 128 MiB.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_BUCKETS = 1 << BUCKET_BITS
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


class _NgramCounts(NamedTuple):
    """N-gram counts in compressed sparse row (CSR) format, with one row per text."""

    buckets: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _count_ngrams(texts: pa.Array) -> _NgramCounts:
    """Count n-grams after lower-casing and collapsing each run of non-letters to one space."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded_texts = [f" {text.decode(errors='replace').lower()} " for text in raw_texts]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    is_letter = _build_letter_mask()[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    char_row_keys = np.repeat(row_keys[:-1], sum_segments(keep_mask, offsets))

    flat_indices = []
    hashes = np.zeros_like(code_points)
    for shift in range(MAX_NGRAM_LENGTH):
        count = len(code_points[shift:])
        hashes = (
            hashes[:count] ^ hashes[:count] >> 15 ^ code_points[shift:]
        ) * _GOLDEN_RATIO_32
        flat_indices.append(
            (char_row_keys[:count] | hashes >> (32 - BUCKET_BITS))[
                char_row_keys[:count] == char_row_keys[shift:]
            ]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_offsets = find_run_offsets(flat_indices)
    flat_indices = flat_indices[run_offsets[:-1]]
    buckets = (flat_indices % _BUCKETS).astype(np.int64)
    return _NgramCounts(
        buckets, np.diff(run_offsets), np.searchsorted(flat_indices, row_keys)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels with their log priors and per-bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its posterior probability for each text."""
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            ngrams = _count_ngrams(texts)
            log_likelihoods = [
                sum_segments(
                    log_probs[ngrams.buckets] * ngrams.counts,
                    ngrams.offsets,
                    np.float64,
                )
                for log_probs in self.log_probabilities
            ]
            has_letters = np.diff(ngrams.offsets) > 0
            log_joint = (np.column_stack(log_likelihoods) + self.log_priors)[
                has_letters
            ]
            label_indices[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(lang_pred=labels.take(label_indices), score=scores)


def _aggregate_partition_ngrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language and bucket before the shuffle."""
    totals = np.zeros(len(languages) * _BUCKETS, np.int64)
    for batch in batches:
        language_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for block_slice in iter_block_slices(batch["text"], BLOCK_BYTES):
            ngrams = _count_ngrams(batch["text"][block_slice])
            flat_indices = (
                language_indices[block_slice][offsets_to_parent_indices(ngrams.offsets)]
                * _BUCKETS
                + ngrams.buckets
            )
            np.add.at(totals, flat_indices, ngrams.counts)
    flat_indices = np.flatnonzero(totals)
    yield pa.record_batch({"cell": flat_indices, "count": totals[flat_indices]})


def fit_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows are counted each time. Null or empty texts contribute only to their language's
    prior. If there are no labelled rows, the model has no languages.
    """
    labelled_df = docs.select("lang", "text").filter(col("lang").isNotNull())
    docs_per_language = dict(
        sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(docs_per_language) > MAX_LANGUAGES:
        raise ModelError(f"The lang column has more than {MAX_LANGUAGES} values.")
    configure_workers(docs.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(
        partial(_aggregate_partition_ngrams, list(docs_per_language)),
        "cell long, count long",
    )
    sparse_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(docs_per_language), _BUCKETS), float(smoothing))
    counts.reshape(-1)[sparse_counts["cell"].to_numpy()] += sparse_counts[
        "count"
    ].to_numpy()
    doc_counts = np.array(list(docs_per_language.values()), np.float64)
    return LanguageModel(
        list(docs_per_language),
        np.log(doc_counts / doc_counts.sum()),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    result_schema = "lang_pred string, score double"
    predict_udf = make_blockwise_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        result_schema,
        BLOCK_BYTES,
    )
    return predict_udf("text")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language as ``lang_pred``, with its posterior probability as ``score``.

    Prediction uses only the text, without truncation, and requires no shuffle. Texts that are null,
    empty or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties resolve to the first language in sort order. Duplicate rows and null ids are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    prediction = _build_prediction_column(docs.sparkSession, model).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose prediction meets ``min_score``, optionally restricted to ``languages``.

    Rows are scored as in :func:`identify_languages` and retain all columns. Texts with no letters
    are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _build_prediction_column(docs.sparkSession, model)
    is_allowed_language = prediction["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    return docs.filter(
        is_allowed_language
        & (prediction["score"] > 0)
        & (prediction["score"] >= min_score)
    )
