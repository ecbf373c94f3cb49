"""Compaction of small traffic CSV files into Parquet, the batch job's preferred input format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from curbwatch.functions import rules
from curbwatch.functions.numeric import sum_or_zero
from curbwatch.session import session_settings
from curbwatch.sources.files import read_traffic_csv

# Readers split files only at row group boundaries. A default row group holds about 10M events.
_ROW_GROUP_BYTES = 8 << 20


def compact_traffic(
    spark: SparkSession, csv_path: str, parquet_path: str, bytes_per_file: str = "512m"
) -> None:
    """Write every CSV row, valid or not, to Parquet, overwriting any previous output.

    The file count scales with the data: each file gets about ``bytes_per_file`` of shuffle data.
    Rows are clustered by day, which compresses well and enables data skipping on ``timestamp``.
    """
    if f"{csv_path.rstrip('/')}/".startswith(f"{parquet_path.rstrip('/')}/"):
        raise ValueError("the Parquet path would replace the CSV files it is made from")
    aqe_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_file,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    rebalanced_df = (
        read_traffic_csv(spark, csv_path)
        .withColumn("day", col("timestamp").substr(1, 8))
        .hint("rebalance", "day")
        .drop("day")
    )
    with session_settings(spark, aqe_settings):
        writer = rebalanced_df.write.mode("overwrite").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(parquet_path)


def traffic_control_totals(traffic: DataFrame) -> DataFrame:
    """Count rows, valid rows, their vehicles and distinct sensors per date, for reconciliation."""
    is_valid = rules.passes_all_rules(rules.traffic_rules())
    return traffic.groupBy("date").agg(
        count("*").alias("row_count"),
        count_if(is_valid).alias("valid_rows"),
        sum_or_zero(when(is_valid, col("vehicle_count"))).alias("vehicles"),
        count_distinct("sensor_id").alias("sensors"),
    )
