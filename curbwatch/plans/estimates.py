"""Sketch-based estimates and ML models. Results are approximate, assessed by error bounds or metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbwatch.analytics import sketches
from curbwatch.models import weather_warnings
from curbwatch.models.accident_risk import accident_risk
from curbwatch.models.calibration import estimate_sensor_biases
from curbwatch.models.density_labels import predict_density
from curbwatch.models.failure_risk import predict_failure_risk
from curbwatch.models.speed_regression import fit_speed_regression
from curbwatch.models.traffic_profiles import cluster_profiles
from curbwatch.models.volume_forecast import forecast_volume
from curbwatch.models.weather_anomalies import score_anomalies
from curbwatch.operators import registry
from curbwatch.operators.validation import usable_readings
from curbwatch.plans.warehouse import LAST_WEEK_START, Warehouse
from curbwatch.sinks.folders import PartitionedDataset
from curbwatch.workspace import new_folder


def approx_reporting_sensors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches of reporting sensors per zone and day, then roll them up to estimate distinct counts."""
    warehouse = Warehouse(spark, data_dir)
    daily_sketches = sketches.sender_sketches(
        warehouse.readings, warehouse.events, warehouse.sensor_zones
    )
    output = output or new_folder(spark, "sketches")
    dataset = PartitionedDataset(
        spark, f"{output}/senders", daily_sketches.schema, ["day"]
    )
    dataset.replace_all(daily_sketches)
    return sketches.reporting_sensors(dataset.read())


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per zone and time slot."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.speed_percentiles(warehouse.events, warehouse.sensor_zones)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter sensors in the traffic feed, with estimated row counts."""
    return sketches.heavy_senders(Warehouse(spark, data_dir).traffic)


def sensor_bias_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant temperature bias relative to the other sensors in its zone."""
    warehouse = Warehouse(spark, data_dir)
    return estimate_sensor_biases(warehouse.readings, warehouse.sensor_zones)


def speed_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-zone regression of speed on traffic volume, peak hours and rain."""
    warehouse = Warehouse(spark, data_dir)
    return fit_speed_regression(
        warehouse.readings, warehouse.events, warehouse.sensor_zones
    )


def traffic_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traffic sensors by their weekday traffic profile."""
    return cluster_profiles(Warehouse(spark, data_dir).events)


def traffic_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Forecast hourly vehicle counts per traffic sensor for the week starting at ``cutoff``."""
    return forecast_volume(Warehouse(spark, data_dir).events, cutoff)


def density_label_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Predict traffic density for unlabelled events and for all events from ``cutoff`` onwards."""
    return predict_density(Warehouse(spark, data_dir).events, cutoff)


def accident_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Predict accident risk per traffic sensor and hour for the week starting at ``cutoff``."""
    warehouse = Warehouse(spark, data_dir)
    return accident_risk(
        warehouse.readings, warehouse.events, warehouse.sensor_zones, cutoff
    )


def sensor_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Predict each sensor's daily risk of being reported offline in the week starting at ``cutoff``."""
    warehouse = Warehouse(spark, data_dir)
    return predict_failure_risk(
        warehouse.sensors,
        warehouse.updates,
        warehouse.weather,
        warehouse.traffic,
        cutoff.date(),
    )


def weather_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Compute each reading's anomaly score against its sensor's baseline before ``cutoff``."""
    warehouse = Warehouse(spark, data_dir)
    return score_anomalies(warehouse.readings, warehouse.sensor_zones, cutoff)


def extreme_weather_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Produce day-ahead frost, heat and strong wind forecasts per zone, hourly from ``cutoff``."""
    warehouse = Warehouse(spark, data_dir)
    parks = registry.zone_parks(warehouse.zones)
    readings = usable_readings(
        warehouse.table("weather_history").union(warehouse.weather)
    )
    return weather_warnings.forecast_extremes(
        readings, warehouse.sensor_zones, parks, cutoff
    )
