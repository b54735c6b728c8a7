"""Document quality scoring with a k-nearest-neighbours (k-NN) classifier.

Documents are compared in a latent semantic space spanned by the top singular vectors of the full
corpus's weighted term matrix. In addition to hashed words, the terms capture word shape and
repeat distance, which distinguish low-quality text from prose in any language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from screenreach.llm.arrays import (
    to_binary_array,
    iter_block_slices,
    is_run_start,
    flatten,
    argsort_hashes,
    mix64,
    offsets_to_parent_indices,
)
from screenreach.llm.runtime import make_blockwise_udf
from screenreach.llm.words import Words
from screenreach.scratch import configure_workers

BLOCK_BYTES = 1 << 20
TERMS = 1024

# Number of cosine similarities held in memory at a time.
BLOCK_CELLS = 1 << 18

# Term weights are quantised to integers up to this value so sums do not depend on partitioning.
_WEIGHT_SCALE = 1024
_STRIPES = 256

# A word's shape is its length bucket and the classes of its first and last bytes.
# Bytes not listed here belong to class 0.
_BYTE_KINDS = (
    [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)],
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b".,;:",
)
_KIND = sum(
    kind * np.isin(np.arange(256), list(members))
    for kind, members in enumerate(_BYTE_KINDS, 1)
)
_KINDS = len(_BYTE_KINDS) + 1
_LENGTH_CLASSES = 4
_GAP_CLASSES = 10
_SHAPES = _KINDS * _KINDS * _LENGTH_CLASSES
_WORD_TERMS = TERMS - _SHAPES - 2 * _GAP_CLASSES


@dataclass(frozen=True)
class KnnSettings:
    """Hyperparameters for the k-NN classifier."""

    dimensions: int = 64
    neighbours: int = 15
    # Training examples are a seeded uniform sample of at most this many labelled rows. This
    # bounds the broadcast size and the work per document.
    max_examples: int = 4096
    seed: int = 0


def _compute_gap_classes(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each hash's previous occurrence in its text.

    First occurrences get class 0.
    """
    order = argsort_hashes(hashes)
    gaps = np.empty(len(order), np.int64)
    gaps[order] = np.where(
        is_run_start(hashes[order], text_idx[order]), 0, order - np.roll(order, 1)
    )
    return np.minimum(np.frexp(gaps)[1], _GAP_CLASSES - 1)


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the quantised square roots of the relative term frequencies, one row per text."""
    words = Words.of(texts)
    hashes = words.hashes()
    text_idx = offsets_to_parent_indices(words.offsets)
    bigram_hashes = (
        np.where(is_run_start(text_idx), 0, mix64(np.roll(hashes, 1))) + hashes
    )
    first = _KIND[words.data[words.bounds[:-1]]]
    last = _KIND[words.data[words.bounds[1:] - 1]]
    length_bucket = np.minimum(np.diff(words.bounds) // 3, _LENGTH_CLASSES - 1)
    feature_groups = (
        (_WORD_TERMS, (hashes % _WORD_TERMS).view(np.int64)),
        (_SHAPES, (first * _KINDS + last) * _LENGTH_CLASSES + length_bucket),
        (_GAP_CLASSES, _compute_gap_classes(hashes, text_idx)),
        (_GAP_CLASSES, _compute_gap_classes(bigram_hashes, text_idx)),
    )
    counts = [
        np.bincount(text_idx * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        for size, terms in feature_groups
    ]
    term_freqs = np.hstack(counts) / np.maximum(np.diff(words.offsets), 1)[:, None]
    return np.rint(_WEIGHT_SCALE * np.sqrt(term_freqs))


def _compute_partition_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document count, document frequencies and Gram matrix, in stripes."""
    num_docs = 0
    doc_freqs = np.zeros(TERMS)
    gram_matrix = np.zeros((TERMS, TERMS))
    for batch in batches:
        num_docs += len(batch)
        for block_slice in iter_block_slices(batch["text"], BLOCK_BYTES):
            weights = _compute_term_weights(batch["text"][block_slice])
            doc_freqs += (weights > 0).sum(axis=0)
            gram_matrix += weights.T @ weights
    if num_docs:
        totals = np.concatenate(
            [[num_docs], doc_freqs, gram_matrix[np.tril_indices(TERMS)]]
        )
        stripe_offsets = np.arange(_STRIPES + 1) * len(totals) // _STRIPES
        stripes = to_binary_array(totals.astype(np.int64), stripe_offsets)
        yield pa.record_batch({"stripe": np.arange(_STRIPES), "totals": stripes})


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for stripe, subtotal in zip(batch["stripe"].to_pylist(), batch["totals"]):
            totals[stripe] += np.frombuffer(subtotal.as_py(), np.int64)
    for stripe, total in totals.items():
        yield pa.record_batch({"stripe": [stripe], "totals": [total.tobytes()]})


def fit_latent_space(docs: DataFrame, dimensions: int) -> np.ndarray:
    """Fit the projection matrix from term weights to latent vectors on all documents."""
    configure_workers(docs.sparkSession)
    schema = "stripe long, totals binary"
    stripes = (
        docs.select("text")
        .mapInArrow(_compute_partition_totals, schema)
        .repartition("stripe")
    )
    totals = stripes.mapInArrow(_sum_stripes, schema).toArrow().sort_by("stripe")
    if not len(totals):
        return np.zeros((TERMS, dimensions))
    num_docs, doc_freqs, lower_tri = np.split(
        flatten(totals["totals"], np.int64)[0], [1, 1 + TERMS]
    )
    idf = 1 + np.log((1 + num_docs) / (1 + doc_freqs))
    gram_matrix = np.zeros((TERMS, TERMS))
    gram_matrix[np.tril_indices(TERMS)] = lower_tri
    _, eigenvectors = np.linalg.eigh(gram_matrix * np.outer(idf, idf), UPLO="L")
    return idf[:, None] * eigenvectors[:, -dimensions:]


def embed(space: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return an L2-normalised embedding per text, or a zero vector for a text with no words."""
    vectors = _compute_term_weights(texts) @ space
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _embed_as_binary(space: np.ndarray, texts: pa.Array) -> pa.Array:
    return to_binary_array(
        embed(space, texts).ravel(), np.arange(len(texts) + 1) * space.shape[1]
    )


@dataclass(frozen=True)
class QualityModel:
    """A latent space with the embeddings and labels of the training examples."""

    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Average the labels of each text's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        scores = np.full(len(texts), self.labels.mean())
        vectors = embed(self.space, texts)
        kth_idx = max(len(self.labels) - self.neighbours, 0)
        batch_size = max(BLOCK_CELLS // len(self.labels), 1)
        for start in range(0, len(texts), batch_size):
            rows = slice(start, start + batch_size)
            similarities = vectors[rows] @ self.vectors.T
            threshold = np.partition(similarities, kth_idx, axis=1)[:, [kth_idx]]
            # The tolerance preserves ties despite floating-point rounding differences between rows.
            similarities[similarities < np.maximum(threshold - 1e-12, 0)] = 0
            total = similarities.sum(axis=1)
            np.divide(
                similarities @ self.labels, total, out=scores[rows], where=total > 0
            )
        return pa.array(scores.round(9))


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: KnnSettings = KnnSettings()
) -> QualityModel:
    """Fit the latent space on all texts and sample training examples from the labelled documents.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Rows with any other quality, or with a
    null or unmatched id, are ignored. Multiple labels for the same id are averaged.
    """
    space = fit_latent_space(docs, settings.dimensions)
    sample_key = xxhash64(lit(settings.seed), "doc_id")
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(settings.max_examples)
    )
    embed_udf = make_blockwise_udf(
        docs.sparkSession, partial(_embed_as_binary, space), "binary", BLOCK_BYTES
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(sample_key.alias("draw"), embed_udf("text").alias("vector"), "label")
        .orderBy("draw", "vector")
        .limit(settings.max_examples)
        .toArrow()
    )
    vectors = flatten(examples["vector"], np.float64)[0].reshape(-1, space.shape[1])
    return QualityModel(
        space, vectors, examples["label"].to_numpy(), settings.neighbours
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Compute a ``score`` from 0 to 1 for each row using exact cosine k-NN over all examples.

    Scoring uses only the text, without truncation, and requires no shuffle. All examples tied with
    the k-th neighbour are included. Null or empty texts get the mean training label, and every
    score is 0.5 if there are no examples. Duplicate rows and null ids are preserved, empty input
    produces no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score_udf = make_blockwise_udf(
        spark, lambda texts: model_bc.value.score(texts), "double", BLOCK_BYTES
    )
    return docs.select("doc_id", score_udf("text").alias("score"))
