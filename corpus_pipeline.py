"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the ``documents``
schema, and all accept empty input. See each operator for how it handles nulls, empty texts, ties
and duplicate rows. Extra columns are passed through until the packing stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, crc32

from screenreach.llm.exact_dedup import drop_exact_duplicates
from screenreach.llm.jaccard_join import drop_near_duplicates
from screenreach.llm.language_id import fit_language_model, keep_identified
from screenreach.llm.packing import tokenise_into_pieces, pack_pieces
from screenreach.llm.queries import PACKING_TOKENIZER, read_documents
from screenreach.llm.runtime import resolve_tokenizer_path
from screenreach.llm.substring_dedup import trim_repeats
from screenreach.scratch import Scratch


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop texts it cannot confidently identify."""
    return keep_identified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalised text, keeping the first of each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per cluster linked by 80% Jaccard similarity of 5-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, and recompute ``n_chars``."""
    return trim_repeats(docs).withColumn("n_chars", char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack the pieces, with their token ids, into 2,048-token sequences."""
    pieces = tokenise_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage is checkpointed as Parquet in the shared scratch directory, so losing an executor
    never recomputes an earlier stage. A checkpoint is deleted once the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        stage_output = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(docs)
        docs = stage_output
    return docs
