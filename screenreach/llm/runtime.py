"""Helpers for building blockwise Arrow UDFs and resolving tokenizer file paths."""

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from screenreach.llm.arrays import iter_block_slices
from screenreach.scratch import configure_workers


def make_blockwise_udf(
    spark: SparkSession,
    block_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``block_fn`` on whole texts, about ``block_bytes`` per call."""
    configure_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(texts[block]) for block in iter_block_slices(texts, block_bytes)]
        )

    return arrow_udf(apply, return_type)


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
