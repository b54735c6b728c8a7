"""Test that the shuffle preserves all rows, balances shards exactly and orders rows without bias."""

import re
import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest

from screenreach.llm import queries
from screenreach.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    get_physical_plan,
    count_by_columns,
)


def test_matrix_follows_hypergeometric_distribution():
    observed_counts = Counter(
        sample_communication_matrix([3, 5, 4], 2, seed)[1, 0] for seed in range(4000)
    )
    for rows_sent in range(6):
        probability = comb(5, rows_sent) * comb(7, 6 - rows_sent) / comb(12, 6)
        assert observed_counts[rows_sent] / 4000 == pytest.approx(
            probability, abs=0.025
        )


def test_matrix_has_exact_marginals_for_billions_of_rows():
    source_sizes = [40_000_000_001, 0, 7, 9_000_000_000]
    matrix = sample_communication_matrix(source_sizes, 7, seed=0)
    assert matrix.sum(axis=1).tolist() == source_sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS * 9])
def test_assigns_unique_shard_and_slot_to_each_row(spark, rows):
    docs_df = create_corpus_df(spark, rows)
    sharded_df = shuffle_into_shards(docs_df.withColumn("shard", docs_df["key"]), 5)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert count_by_columns(sharded_df, *docs_df.columns) == count_by_columns(docs_df)
    assert count_by_columns(sharded_df, "slot", "shard") == Counter(
        divmod(n, 5) for n in range(len(rows))
    )


def test_order_is_random_and_depends_on_the_seed(spark, tmp_path):
    docs_df = spark.range(0, 4000, numPartitions=4)
    write_shards(docs_df, str(tmp_path / "shards"), 4, seed=1)
    written_rows = count_by_columns(
        spark.read.parquet(str(tmp_path / "shards")), "id", "shard", "slot"
    )
    assert np.abs(np.corrcoef(np.array(list(written_rows)).T)[0, 1:]).max() < 0.06
    assert written_rows == count_by_columns(shuffle_into_shards(docs_df, 4, seed=1))
    assert written_rows != count_by_columns(shuffle_into_shards(docs_df, 4, seed=2))


def test_job_reports_every_document_without_python_workers(spark, sample_dir):
    assignments_df = queries.shard_places(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(assignments_df)
    )
    assert count_by_columns(assignments_df, "doc_id", "size", "text_crc32") == Counter(
        (row.doc_id, len(row.text.encode()) + 1, zlib.crc32(row.text.encode()))
        for row in queries.read_documents(spark, sample_dir).collect()
    )
