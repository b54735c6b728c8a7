"""Test cluster scalability: partition balance, broadcast size limits and efficient query plans."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from screenreach.errors import SetupError
from screenreach.operators import joins
from screenreach.operators.history import summarise_records
from screenreach.operators.joins import Lookup, salted_join
from screenreach.operators.ranking import top_n_per_group, number_rows
from screenreach.plans import intake, preparation, training
from screenreach.session import materialise, generate_folder_path, get_shared_folder
from screenreach.sources.tables import read_tables
from tests.support import to_multiset, configured, get_executed_plan

# Disable auto-broadcast and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(90_000).withColumn("key", key)


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_reduces_skew_and_preserves_results(spark, skewed, how):
    lookup_df = spark.range(0, 90_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    salted_df = salted_join(skewed, lookup_df, "key", ["id"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert to_multiset(salted_df) == to_multiset(unsalted_df)
    assert (
        get_largest_partition_share(materialise(salted_df))
        < 0.25
        < get_largest_partition_share(materialise(unsalted_df))
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, monkeypatch):
    lookup = Lookup.measure(
        materialise(spark.range(50).toDF("key").withColumn("value", lit(1))), "key"
    )
    broadcast_join_df = lookup.attach(skewed, ["id"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", lookup.size_bytes - 1)
    shuffle_join_df = lookup.attach(skewed, ["id"])
    assert "BroadcastExchange" in get_executed_plan(broadcast_join_df)
    assert "BroadcastExchange" not in get_executed_plan(shuffle_join_df)
    assert to_multiset(broadcast_join_df) == to_multiset(shuffle_join_df)


def test_rows_are_numbered_across_partitions(spark, skewed):
    numbered_df = number_rows(skewed, [col("key").isNull(), desc("id")], "no")
    rows = sorted(numbered_df.collect(), key=lambda row: (row.key is None, -row.id))
    assert [row.no for row in rows] == list(range(90_000))
    assert get_largest_partition_share(numbered_df) < 0.25


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(top_n_per_group(skewed, "key", ["id"], 3)),
    )


def test_training_scans_each_table_once_and_prunes_columns(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(training.training_profile(spark, sample_dir))
    assert plan.count("FileScan") == 3
    assert "memo" not in plan and "load_date" not in plan
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_summarise_records_scans_each_table_once(spark, sample_dir):
    tables = read_tables(spark, sample_dir, "exams", "calls", "socio")
    assert get_executed_plan(summarise_records(*tables)).count("FileScan") == 3


def test_profile_at_call_scans_each_table_once(spark, sample_dir):
    assert (
        get_executed_plan(training.profile_at_call(spark, sample_dir)).count("FileScan")
        == 3
    )


def test_backfill_joins_only_calls_without_area(spark, sample_dir):
    plan = get_executed_plan(preparation.backfill_call_area(spark, sample_dir))
    assert plan.count("Join") == 1 and "Union" in plan


@pytest.mark.parametrize(
    "job", [intake.validate_uploads, intake.read_call_files, intake.read_invitee_files]
)
def test_files_are_split_once_without_shuffle(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert "Exchange" not in plan and plan.count("array_remove(") == 1


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert generate_folder_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
