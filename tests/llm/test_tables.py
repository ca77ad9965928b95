"""Tests for the join, sampling and batching helpers shared by corpus operators."""

import pyarrow as pa
from pyspark.sql.functions import count, spark_partition_id

from ranktide.llm.batches import rebatch_by_key
from ranktide.llm.tables import bounded_sample, lookup_join
from ranktide.sources.storage import stage
from tests.support.results import values
from tests.support.spark import settings


def test_lookup_join_avoids_partition_skew_on_hot_key(spark, few_broadcasts):
    skewed_df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 50) AS key"
    )
    lookup_df = stage(skewed_df.groupBy("key").count().filter("NOT key <=> 7"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], "count", "left")
        max_partition_rows = max(
            values(
                joined_df.groupBy(spark_partition_id()).agg(count("*").alias("n")), "n"
            )
        )
    expected = [
        1500 if n % 2 == 0 else None if n % 50 == 7 else 60 for n in range(3000)
    ]
    assert values(joined_df, "count", order=["id"]) == expected
    assert max_partition_rows < 500


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        values(
            bounded_sample(spark.range(5000, numPartitions=num_partitions), 100), "id"
        )
        for num_partitions in (1, 7)
    ]
    assert (
        samples[0] == samples[1] and len(samples[0]) == 100 and max(samples[0]) > 4000
    )
    assert values(bounded_sample(spark.range(3), 100), "id") == [0, 1, 2]


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1, 2], [2, 2, 2], [2, 3, 4], [4])
    ]
    assert [
        table["key"].to_pylist() for table in rebatch_by_key(iter(batches), "key", 2)
    ] == [
        [1, 1],
        [2, 2, 2, 2, 2, 3],
        [4, 4],
    ]
