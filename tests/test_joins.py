"""Tests that salted joins match plain joins and distribute hot keys across tasks."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from curbwatch.operators import joins
from curbwatch.operators.asof import as_of_join
from curbwatch.operators.enrichment import enrich
from curbwatch.session import session_settings
from tests.made_up import at, event, reading, sensor, make_zone
from tests.support import assert_same_rows, max_task_row_fraction, physical_plan

# A third of the rows share one key, so without salting one task would far exceed this limit.
MAX_TASK_ROW_FRACTION = 0.2


@pytest.fixture
def many_tasks(spark, nothing_fits_broadcast) -> Iterator[None]:
    """Use 16 shuffle partitions and disable AQE so they are not coalesced or split."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def skewed_facts(spark: SparkSession) -> DataFrame:
    """Build a fact table where a third of the keys are 0, a third null, and the rest in 0-499."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500)
    return spark.range(0, 6000, numPartitions=16).select(
        key.alias("key"), row_id.alias("fact")
    )


def dimension(spark: SparkSession) -> DataFrame:
    """Build a dimension table with keys 0-399, some of them duplicated."""
    return spark.range(450).select(
        ((col("id") + 1) % 400).alias("key"), col("id").alias("row")
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_distributes_hot_and_null_keys(spark, how):
    joined = joins.join_dimension(skewed_facts(spark), dimension(spark), ["key"], how)
    assert_same_rows(joined, skewed_facts(spark).join(dimension(spark), "key", how))
    assert max_task_row_fraction(joined) < MAX_TASK_ROW_FRACTION


@pytest.mark.parametrize(("limit", "is_shuffled"), [("10m", False), ("100b", True)])
def test_join_dimension_broadcasts_only_within_threshold(spark, limit, is_shuffled):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        plan = physical_plan(
            joins.join_dimension(skewed_facts(spark), dimension(spark), ["key"])
        )
    assert ("SortMergeJoin" in plan) == is_shuffled


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_streaming_lookup_uses_hash_join_only_within_threshold(
    spark, tmp_path, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "_MOST_HASHED_BYTES", limit)
    facts = skewed_facts(spark)
    stream = spark.readStream.schema(facts.schema).parquet(str(tmp_path))
    assert join in physical_plan(
        joins.join_dimension(stream, dimension(spark), ["key"], like=facts)
    )


@pytest.mark.usefixtures("many_tasks")
def test_join_group_aggregates_distributes_hot_key(spark):
    facts = skewed_facts(spark)
    aggregates = facts.groupBy("key").agg(
        count("*").alias("count"), F.max("fact").alias("last")
    )
    joined = joins.join_group_aggregates(facts, aggregates, ["key"])
    assert_same_rows(joined, facts.join(aggregates, "key"))
    assert max_task_row_fraction(joined) < MAX_TASK_ROW_FRACTION


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_handles_skew_on_either_side(spark, how):
    sizes = [
        ("both", 70, 70),
        ("left", 1500, 1),
        ("right", 1, 1500),
        ("alone", 1500, 0),
    ]
    sizes += [("copies", 2, 400), (None, 5, 5), ("unasked", 0, 9), ("rare", 1, 0)]
    key_counts = spark.createDataFrame(sizes, "key string, left int, right int")

    def make_join_input(value_col: str, count_index: int) -> DataFrame:
        rows = [
            (size[0], value) for size in sizes for value in range(size[count_index])
        ]
        rows = [(key, 0 if key == "copies" else value) for key, value in rows]
        return spark.createDataFrame(rows, f"key string, {value_col} int")

    left = make_join_input("a", 1)
    right = make_join_input("b", 2)
    salt_grids = joins.compute_salt_grids(
        key_counts, ["key"], col("left"), col("right")
    )
    joined = joins.many_to_many_join(left, right, ["key"], salt_grids, ("a", "b"), how)
    assert_same_rows(joined, left.join(right, "key", how))
    assert max_task_row_fraction(joined) < MAX_TASK_ROW_FRACTION


@pytest.mark.usefixtures("many_tasks")
def test_enrichment_distributes_hot_sensor_day_key(city):
    sensor_ids = [f"s{i}" for i in range(200)]
    skewed_ids = ["s0"] * 99 + sensor_ids
    warehouse = city(
        sensors=[sensor(sensor_id) for sensor_id in sensor_ids],
        city_zones=[make_zone()],
        weather_readings=[
            reading(sensor_id, at(seconds=n)) for n, sensor_id in enumerate(skewed_ids)
        ],
        traffic_events=[
            event(sensor_id, at(seconds=n)) for n, sensor_id in enumerate(skewed_ids)
        ],
    )
    enriched = enrich(warehouse.feeds.validated())
    assert enriched.count() == 100 * 100 + 199
    assert max_task_row_fraction(enriched) < MAX_TASK_ROW_FRACTION


@pytest.mark.usefixtures("many_tasks")
def test_as_of_join_distributes_rows_with_same_key_and_timestamp(spark):
    facts = skewed_facts(spark).dropna().withColumn("time", lit(50).cast("long"))
    timeline = spark.range(500).select(
        col("id").alias("key"), (col("id") % 100).alias("time")
    )
    joined = as_of_join(facts, timeline, ["key"], "time", block_size=10).dropna(
        subset="latest"
    )
    assert joined.count() == facts.filter("key % 100 <= 50").count()
    assert max_task_row_fraction(joined) < MAX_TASK_ROW_FRACTION
