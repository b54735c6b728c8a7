"""Combiners that merge rows from multiple batches into one row per key.

Stored tables reference their combiner by name, so the names must not change. Each combiner
preserves its input columns and is commutative and associative.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from screenreach.operators.calls import merge_tallies
from screenreach.operators.exams import merge_summaries
from screenreach.operators.socio import last_statements

# Optional ordering column that identifies the latest row per key. Hidden from readers.
SEQUENCE = "_sequence"


def _combine_years(years: DataFrame, last_seq: str, *extra: Column) -> DataFrame:
    return years.groupBy("id", "call_year").agg(
        F.max("state").alias("state"),
        F.max("item").alias("item"),
        max_by("area", last_seq).alias("area"),
        F.sum("call_count").alias("call_count"),
        F.max(last_seq).alias(last_seq),
        *extra,
    )


def _combine_sequenced_years(years: DataFrame) -> DataFrame:
    batch_aggs = F.min("first_batch").alias("first_batch"), F.max("last_batch").alias(
        "last_batch"
    )
    return _combine_years(years, "last_seq", *batch_aggs)


def _combine_people(people: DataFrame) -> DataFrame:
    latest_aggs = [F.max(name).alias(name) for name in ("statement", "last_batch")]
    return merge_summaries(people, ["id"], *latest_aggs)


def _combine_maxima(people: DataFrame) -> DataFrame:
    return people.groupBy("id").agg(
        *[F.max(c).alias(c) for c in people.columns if c != "id"]
    )


COMBINERS = {
    "statements": last_statements,
    "exam_summaries": partial(merge_summaries, keys=["id"]),
    "people": _combine_people,
    "call_tallies": merge_tallies,
    "call_years": partial(_combine_years, last_seq=SEQUENCE),
    "stamped_call_years": _combine_sequenced_years,
    "maxima": _combine_maxima,
}
