"""Model tests: reference solutions, accuracy on holdout weeks, and leakage of future data."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from curbwatch.functions.clock import timestamp_ntz_literal
from curbwatch.models.logistic import fit_probability
from curbwatch.plans import estimates
from curbwatch.plans.warehouse import LAST_WEEK_START, PERIOD_START, with_shared_views
from curbwatch.schemas import DENSITIES
from tests.made_up import at, event, reading, sensor, format_device_timestamp
from tests.messy_city import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_scratch_tables,
    run_duckdb_query,
    to_frame,
)

CUTOFF = f"TIMESTAMP '{LAST_WEEK_START}'"
ZONED_READINGS = "FROM readings JOIN sensor_zones USING (sensor_id)"


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.astype(bool)
    u_statistic = (
        scores.rank()[positives].sum() - positives.sum() * (positives.sum() + 1) / 2
    )
    return u_statistic / (positives.sum() * (~positives).sum())


def perturb_rows_from_cutoff(tables: dict, table: str, **overrides: object) -> dict:
    """Return the tables with `overrides` applied to rows of `table` from LAST_WEEK_START on."""
    holdout_mask = [
        (row["timestamp"] or "") >= format_device_timestamp(LAST_WEEK_START)
        for row in tables[table]
    ]
    rows = [
        row | overrides if is_holdout else row
        for row, is_holdout in zip(tables[table], holdout_mask)
    ]
    return tables | {table: rows}


def test_sensor_biases_match_penalised_least_squares(spark, messy_dir):
    tables_before = list_scratch_tables(spark)
    result = to_frame(estimates.sensor_bias_calibration(spark, messy_dir)).set_index(
        "sensor_id"
    )
    assert not any(
        name.startswith("levels-")
        for name in list_scratch_tables(spark) - tables_before
    )
    readings = run_duckdb_query(ZONED_READINGS, messy_dir)
    assert result.readings.to_dict() == readings.sensor_id.value_counts().to_dict()
    for _, rows in readings.groupby("zone_id"):
        sensor_dummies = pd.get_dummies(rows.sensor_id)
        hour_dummies = pd.get_dummies(rows.hour_start)
        design = np.hstack([sensor_dummies, hour_dummies])
        n_sensors = sensor_dummies.shape[1]
        penalised = np.vstack([design, np.eye(n_sensors, design.shape[1])])
        coefs, *_ = np.linalg.lstsq(penalised, np.pad(rows.temperature, (0, n_sensors)))
        assert result.bias[sensor_dummies.columns].to_numpy() == pytest.approx(
            coefs[:n_sensors], abs=0.01
        )
        assert result.bias[sensor_dummies.columns].sum() == pytest.approx(0, abs=1e-9)


def test_speed_regression_matches_ridge_solution(spark, any_dir):
    events = run_duckdb_query(
        f"""FROM reports JOIN sensor_zones USING (sensor_id) JOIN (
                SELECT zone_id, hour_start, max(rainfall) AS rain {ZONED_READINGS}
                WHERE isfinite(rainfall) AND rainfall >= 0 GROUP BY ALL)
            USING (zone_id, hour_start)""",
        any_dir,
    )
    result = to_frame(estimates.speed_weather_regression(spark, any_dir)).set_index(
        "zone_id"
    )
    assert result.events.to_dict() == events.zone_id.value_counts().to_dict()
    for zone_id, rows in events.assign(one=1.0).groupby("zone_id"):
        design = np.vstack(
            [rows[["one", "vehicle_count", "is_peak_hour", "rain"]], np.eye(4)[1:]]
        )
        coefs, *_ = np.linalg.lstsq(design, np.pad(rows.avg_speed, (0, 3)))
        assert result.loc[zone_id].to_numpy()[1:] == pytest.approx(
            coefs, rel=1e-6, abs=1e-7
        )


def test_profile_clusters_are_compact_and_consistent(spark, medium_dir):
    hourly = run_duckdb_query(
        """SELECT sensor_id, hour(event_ts) AS hour, sum(vehicle_count) AS vehicles
           FROM reports WHERE isodow(day) <= 5 GROUP BY ALL""",
        medium_dir,
    ).pivot(index="sensor_id", columns="hour", values="vehicles")
    profiles = hourly.div(hourly.sum(axis=1), axis=0).dropna()
    result = to_frame(estimates.traffic_profile_clusters(spark, medium_dir))
    result = result.set_index("sensor_id").sort_index()
    assert result.busiest_hour.to_dict() == profiles.idxmax(axis=1).to_dict()
    centroids = profiles.groupby(result.cluster).mean()
    assigned_dist = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[result.cluster].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert result.distance.to_numpy() == pytest.approx(assigned_dist)
    assert np.isclose(assigned_dist, nearest_dist).mean() >= 0.95
    assert (assigned_dist**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_sensors_with_identical_profiles_form_one_cluster(spark, city):
    rows = [event(sensor_id, at(hour)) for sensor_id in "ab" for hour in range(24)]
    rows += [event("idle", at(hour), vehicle_count=0) for hour in range(24)] + [
        event("rare")
    ]
    result = estimates.traffic_profile_clusters(
        spark, city(traffic_events=rows).data_dir
    )
    assert_same_rows(result, [("a", 240, 0, 0, 0.0), ("b", 240, 0, 0, 0.0)])


def test_volume_forecast_beats_per_sensor_mean_baseline(spark, medium_dir):
    baseline = run_duckdb_query(
        f"""SELECT sensor_id, sum(vehicle_count) / count(DISTINCT hour_start) AS usual
            FROM reports WHERE event_ts < {CUTOFF} GROUP BY ALL""",
        medium_dir,
    )
    hourly = to_frame(estimates.traffic_volume_forecast(spark, medium_dir)).merge(
        baseline
    )
    errors = (
        hourly[["predicted_vehicles", "usual"]]
        .sub(hourly.actual_vehicles, axis=0)
        .abs()
        .sum()
    )
    assert errors.predicted_vehicles <= 0.3 * errors.usual


def test_volume_forecast_covers_holdout_week_without_leakage(spark, city, messy_dir):
    forecast = estimates.traffic_volume_forecast(spark, messy_dir)
    expected = f"""
        SELECT sensor_id, hour_start, sum(vehicle_count)::BIGINT AS actual_vehicles
        FROM (SELECT DISTINCT sensor_id, {CUTOFF} + to_hours(unnest(range(168))) AS hour_start
              FROM reports WHERE event_ts < {CUTOFF})
             LEFT JOIN reports USING (sensor_id, hour_start) GROUP BY ALL"""
    valid = forecast.where(col("predicted_vehicles").between(0, 1e15))
    assert_matches_sql(
        valid.drop("predicted_vehicles"), with_shared_views(expected), messy_dir
    )
    perturbed = city(
        **perturb_rows_from_cutoff(
            generate_messy_tables(), "traffic_events", vehicle_count=5
        )
    )
    rerun = estimates.traffic_volume_forecast(spark, perturbed.data_dir)
    assert_same_rows(rerun.drop("actual_vehicles"), forecast.drop("actual_vehicles"))


def test_density_model_balanced_accuracy_on_holdout_week(spark, medium_dir):
    holdout = to_frame(estimates.density_label_model(spark, medium_dir)).query(
        "role == 'TEST'"
    )
    is_correct = holdout.predicted_density == holdout.traffic_density
    assert is_correct.groupby(holdout.traffic_density).mean().mean() >= 0.75


def test_density_model_predicts_all_non_training_events_without_leakage(
    spark, city, messy_dir
):
    predicted = estimates.density_label_model(spark, messy_dir)
    expected = f"""
        SELECT event_id, sensor_id, event_ts, vehicle_count, avg_speed, traffic_density,
               if(traffic_density IN {DENSITIES}, 'TEST', 'FILL') AS role
        FROM reports WHERE role = 'FILL' OR event_ts >= {CUTOFF}"""
    valid = predicted.where(col("predicted_density").isin(*DENSITIES))
    assert_matches_sql(
        valid.drop("predicted_density"), with_shared_views(expected), messy_dir
    )
    perturbed = city(
        **perturb_rows_from_cutoff(
            generate_messy_tables(), "traffic_events", traffic_density="LOW"
        )
    )
    rerun = estimates.density_label_model(spark, perturbed.data_dir)
    assert_same_rows(*(df.drop("traffic_density", "role") for df in (rerun, predicted)))


def test_accident_risk_auc_on_holdout_week(spark, medium_dir):
    scored = to_frame(estimates.accident_risk_model(spark, medium_dir))
    assert compute_roc_auc(scored.risk, scored.had_accident) >= 0.75


def test_accident_risk_scores_every_hour_without_leakage(spark, city, messy_dir):
    scored = estimates.accident_risk_model(spark, messy_dir)
    expected = f"""
        SELECT sensor_id, hour_start, bool_or(accident) AS had_accident FROM reports
        WHERE event_ts >= {CUTOFF} AND event_ts < {CUTOFF} + INTERVAL 7 DAY GROUP BY ALL"""
    valid = scored.where(col("risk").between(0, 1))
    assert_matches_sql(valid.drop("risk"), with_shared_views(expected), messy_dir)
    perturbed = city(
        **perturb_rows_from_cutoff(
            generate_messy_tables(), "traffic_events", incident_type="ACCIDENT"
        )
    )
    rerun = estimates.accident_risk_model(spark, perturbed.data_dir)
    is_first_hour = col("hour_start") == timestamp_ntz_literal(LAST_WEEK_START)
    assert not scored.where(is_first_hour).isEmpty()
    assert_same_rows(
        *(df.where(is_first_hour).drop("had_accident") for df in (rerun, scored))
    )


def test_failure_risk_auc_on_holdout_week(spark, medium_dir):
    scored = to_frame(estimates.sensor_failure_risk(spark, medium_dir))
    assert compute_roc_auc(scored.risk, scored.reported_offline) >= 0.75


def test_failure_risk_scores_every_day_without_leakage(spark, city, messy_dir):
    scored = estimates.sensor_failure_risk(spark, messy_dir)
    expected = f"""
        SELECT *, EXISTS (FROM sensor_updates u WHERE u.sensor_id = s.sensor_id
                          AND status = 'OFFLINE' AND received_at::DATE = day) AS reported_offline
        FROM (SELECT DISTINCT sensor_id, {CUTOFF}::DATE + unnest(range(7))::INT AS day
              FROM valid_sensors WHERE sensor_id IS NOT NULL) s"""
    valid = scored.where(col("risk").between(0, 1))
    assert_matches_sql(valid.drop("risk"), with_shared_views(expected), messy_dir)
    tables = generate_messy_tables()
    for name in ("sensor_updates", "weather_readings", "traffic_events"):
        tables[name] = [
            row for row in tables[name] if row["received_at"] < LAST_WEEK_START
        ]
    rerun = estimates.sensor_failure_risk(spark, city(**tables).data_dir)
    risk_without_holdout, risk_with_holdout = (
        {
            row.sensor_id: row.risk
            for row in df.collect()
            if row.day == LAST_WEEK_START.date()
        }
        for df in (rerun, scored)
    )
    assert risk_without_holdout == pytest.approx(risk_with_holdout)


def test_anomaly_scores_detect_spike_and_drift_but_ignore_heat_wave(spark, city):
    rng = random.Random(5)
    sensor_ids = [f"s{i}" for i in range(9)]
    cutoff = 96

    def simulate_reading(sensor_id: str, hour: int) -> dict:
        # Injected faults: s0 has a constant warm bias, s1 drifts on the last day, s2 spikes once.
        temperature = (
            10 + 15 * (hour >= cutoff) + 4 * (sensor_id == "s0") + rng.gauss(0, 0.3)
        )
        pressure = (
            1010 + 2.5 * (sensor_id == "s1" and hour >= cutoff) + rng.gauss(0, 0.5)
        )
        humidity = 50 + 35 * ((sensor_id, hour) == ("s2", 100)) + rng.gauss(0, 2)
        values = {
            "temperature": temperature,
            "pressure": pressure,
            "humidity": humidity,
        }
        return reading(
            sensor_id,
            at(hour),
            wind_speed=rng.choice([9.0, None, float("nan")]),
            **values,
        )

    rows = [
        simulate_reading(s, hour) for s in sensor_ids for hour in range(cutoff + 24)
    ]
    warehouse = city(
        sensors=[sensor(s) for s in sensor_ids[:-1]], weather_readings=rows
    )
    scores = to_frame(
        estimates.weather_anomaly_scores(spark, warehouse.data_dir, at(cutoff))
    )
    assert len(scores) == len(rows)
    spikes = scores.query("is_anomaly and sensor_id != 's1'")
    assert spikes[["sensor_id", "event_ts", "suspect"]].values.tolist() == [
        ["s2", at(100), "humidity"]
    ]
    is_drifting = (scores.sensor_id == "s1") & (scores.event_ts >= at(cutoff))
    assert scores.drift[is_drifting].min() > 2 * scores.drift[~is_drifting].max()


def test_anomaly_scores_flag_impossible_winds_but_not_storms(spark, medium_dir):
    scores = to_frame(estimates.weather_anomaly_scores(spark, medium_dir))
    wind_sql = "SELECT reading_id, min(wind_speed) AS wind FROM readings GROUP BY ALL"
    scores = scores.merge(run_duckdb_query(wind_sql, medium_dir).dropna())
    assert scores.is_anomaly[scores.wind.between(40, 150)].mean() < 0.05
    assert scores.is_anomaly[scores.wind > 900].mean() > 0.95


def test_anomaly_scores_are_finite_for_every_messy_reading(spark, messy_dir):
    scores = estimates.weather_anomaly_scores(spark, messy_dir)
    valid = scores.where((col("score") + col("drift")).between(0, 1e9))
    expected = with_shared_views("SELECT reading_id, sensor_id, event_ts FROM readings")
    assert_matches_sql(
        valid.select("reading_id", "sensor_id", "event_ts"), expected, messy_dir
    )


def test_weather_forecast_auc_on_holdout_week(spark, medium_dir):
    forecasts = to_frame(estimates.extreme_weather_forecast(spark, medium_dir)).dropna()
    for kind, min_auc in (("FROST", 0.8), ("HEAT", 0.8), ("WIND", 0.6)):
        rows = forecasts[forecasts.kind == kind]
        assert compute_roc_auc(rows.probability, rows.occurred) >= min_auc


def test_weather_forecast_beats_base_rate_on_weeks_unused_in_feature_design(
    spark, medium_dir
):
    forecasts = estimates.extreme_weather_forecast(
        spark, medium_dir, datetime(2024, 1, 1)
    )
    archived = to_frame(
        forecasts.where(col("issued_at") < timestamp_ntz_literal(PERIOD_START))
    ).dropna()
    for kind, rows in archived.astype({"occurred": float}).groupby("kind"):
        brier_score = ((rows.probability - rows.occurred) ** 2).mean()
        assert brier_score < 0.9 * rows.occurred.var(ddof=0), kind


def test_single_extreme_reading_marks_forecast_as_occurred(spark, city):
    rows = [reading(sensor_id, at(hour)) for sensor_id in "abcde" for hour in (0, 24)]
    rows.append(reading("a", at(24), temperature=35.5))
    warehouse = city(sensors=[*map(sensor, "abcde")], weather_readings=rows)
    forecasts = estimates.extreme_weather_forecast(spark, warehouse.data_dir, at(0))
    assert_same_rows(
        forecasts.where("occurred").select("issued_at", "kind"), [(at(1), "HEAT")]
    )


def test_weather_forecast_ignores_future_readings(spark, city, messy_dir):
    perturbed = city(
        **perturb_rows_from_cutoff(
            generate_messy_tables(), "weather_readings", temperature=-20.0
        )
    )
    original, rerun = (
        to_frame(estimates.extreme_weather_forecast(spark, data_dir))
        .set_index(["issued_at", "zone_id", "kind"])
        .probability.sort_index()
        for data_dir in (messy_dir, perturbed.data_dir)
    )
    assert original.between(0, 1).all()
    assert rerun[LAST_WEEK_START].to_dict() == pytest.approx(
        original[LAST_WEEK_START].to_dict()
    )


def test_stuck_thermometer_is_detected_even_when_consistent_with_zone(spark, city):
    def simulate_temperature(sensor_id: str, hour: int) -> float:
        # Injected fault: s0 is stuck at one value across midnight.
        return 10.0 if sensor_id == "s0" and 21 <= hour < 27 else 10.1 + hour % 3 / 10

    sensor_ids = [f"s{i}" for i in range(6)]
    rows = [
        reading(s, at(h), temperature=simulate_temperature(s, h))
        for s in sensor_ids
        for h in range(30)
    ]
    warehouse = city(sensors=[*map(sensor, sensor_ids)], weather_readings=rows)
    anomalies = estimates.weather_anomaly_scores(
        spark, warehouse.data_dir, at(20)
    ).where("is_anomaly")
    assert_same_rows(
        anomalies.select("sensor_id", "event_ts", "suspect", "is_frozen"),
        [("s0", at(hour), "temperature", True) for hour in range(21, 27)],
    )


def test_logistic_regression_resolves_feature_differences_below_one_tenth(spark):
    df = spark.range(200)
    share = col("id") % 2 * 0.04
    probability = fit_probability(df, {"share": share}, label=share > 0)
    assert df.where((probability > 0.9) != (share > 0)).isEmpty()
