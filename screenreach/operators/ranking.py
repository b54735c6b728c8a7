"""Row numbering and top-N selection without shuffling a whole table or group to one task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from screenreach.session import materialise

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
ROW_COUNTER_BITS = 33


def row_index_in_partition(increasing_id: Column) -> Column:
    """Extract the per-partition row index from a ``monotonically_increasing_id()`` value."""
    return increasing_id.bitwiseAND((1 << ROW_COUNTER_BITS) - 1)


def number_rows(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers from 0, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and materialised. Each partition's row index is offset by
    the sizes of the preceding partitions, so only one count per partition is collected.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_COUNTER_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = get(lit(list(offsets)), partition_id)
    return sorted_df.withColumn(
        output_col, offset + row_index_in_partition(col(output_col))
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: list[Column | str],
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Keep the top ``n`` rows of each group, ranked from 1.

    Spark pushes the rank limit down to each map task, so even a very large group shuffles at
    most ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= n)
