"""Each operator as a job on a folder with ``documents.parquet``, at its production settings.

The jobs report on every document. Where an operator returns text or token ids, they give a digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from screenreach.llm import piece_codec
from screenreach.llm.exact_dedup import find_exact_duplicates
from screenreach.llm.jaccard_join import find_near_duplicate_groups
from screenreach.llm.language_id import fit_language_model, identify_languages
from screenreach.llm.packing import tokenise_into_pieces, pack_pieces
from screenreach.llm.quality_classifier import fit_quality, score_quality
from screenreach.llm.repetition import evaluate_repetition
from screenreach.llm.runtime import resolve_tokenizer_path
from screenreach.llm.sharding import shuffle_into_shards
from screenreach.llm.substring_dedup import remove_repeats
from screenreach.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` deterministically hashes to ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


WORD_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines
FROM split
"""


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition statistics and whether it passes the filter."""
    results = evaluate_repetition(read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    repeat_cols = [
        "covered_fraction",
        "longest_repeat",
        size("repeat_spans").alias("n_spans"),
    ]
    return results.select("doc_id", *count_cols, "base_failed", "kept", *repeat_cols)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as 50-byte matches with earlier documents."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, similarity=0.85
    )


EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalisation."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    docs = read_documents(spark, data_dir).select("doc_id", "text", digest)
    decoded = piece_codec.decode(spark, "ids", model_path)
    return piece_codec.encode(docs, model_path, carry=("doc_id", "text_sha256")).select(
        "doc_id",
        "n_chunks",
        size("ids").cast("long").alias("n_tokens"),
        (sha2(decoded, 256) == col("text_sha256")).alias("round_trip"),
        "ids",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 4096,
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, flagging those over ``max_tokens``."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), model_path)
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenise_into_pieces(read_documents(spark, data_dir), tokenizer_path)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shard_places(spark: SparkSession, data_dir: str, num_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, balanced by row count."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    text = coalesce("text", lit(""))
    return shuffle_into_shards(docs, num_shards).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on ``labels.parquet`` with a third held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
