"""Forecast figures with values worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from types import SimpleNamespace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from voltwell.operators import forecast
from voltwell.plans.forecasting import ForecastInputs

ORIGIN = dt.datetime(2025, 8, 3)
KEYS = "station_id string, origin timestamp_ntz, horizon int"


def test_metrics_by_horizon_and_model_choice(spark):
    samples = spark.createDataFrame(
        [("a", ORIGIN, 1, "val", 0.0, 1.0), ("a", ORIGIN, 2, "val", 4.0, 1.0), ("a", ORIGIN, 6, "val", 2.0, 1.0)],
        f"{KEYS}, split string, energy_kwh double, avg_occupied double")
    guess = lambda energy, busy: samples.select("station_id", "origin", "horizon", F.lit(energy).alias("pred_energy_kwh"), F.lit(busy).alias("pred_avg_occupied"))
    metrics = forecast.forecast_metrics(samples, {"zero": forecast.zero_forecast(samples), "seasonal": guess(1.0, 2.0), "ml": guess(2.0, 0.0)})
    got = {(r["model"], r["target"], r["horizon"]): (r["n"], r["mae"], r["rmse"], r["nonzero_mae"]) for r in metrics.collect()}
    assert len(got) == 3 * 2 * 3  # no row has horizon 24
    assert got["zero", "energy_kwh", "all"] == pytest.approx((3, 2.0, math.sqrt(20 / 3), 3.0))
    assert got["seasonal", "energy_kwh", "all"] == pytest.approx((3, 5 / 3, math.sqrt(11 / 3), 2.0))
    assert got["ml", "energy_kwh", "1"] == (1, 2.0, 2.0, None)
    assert got["ml", "energy_kwh", "6"] == (1, 0.0, 0.0, 0.0)
    chosen = {r["target"]: (r["model"], r["val_mae"]) for r in forecast.select_models(metrics).collect()}
    assert chosen["energy_kwh"] == ("ml", pytest.approx(4 / 3))
    assert chosen["avg_occupied"] == ("seasonal", 1.0)  # a tie


def test_curve_stays_within_capacity_and_gives_the_risk(spark):
    hours = [("a", h, 12.0 if h == 3 else 1.0, 9.0 if h in (3, 5) else 1.0) for h in range(1, 25)]
    hours += [("b", h, -1.0, -1.0) for h in range(1, 25)] + [("c", 1, 1.0, 1.0)]
    hours += [("d", h, 1.0, 2.4) for h in range(1, 25)]
    pred = spark.createDataFrame(hours, "station_id string, horizon int, pred_energy_kwh double, pred_avg_occupied double")
    capacity = spark.createDataFrame([("a", 3), ("b", 2), ("c", 1), ("d", 4)], "station_id string, capacity int")
    curve = forecast.forecast_curve(pred, capacity)
    at = {(r["station_id"], r["hour_ahead"]): tuple(r)[2:] for r in curve.collect()}
    assert at["a", 1] == (1.0, 1.0, 0.3333, 2.0) and at["a", 3] == (12.0, 3.0, 1.0, 0.0) and at["b", 9] == (0.0, 0.0, 0.0, 2.0)
    risk = {r["station_id"]: tuple(r)[1:] for r in forecast.forecast_risk(curve).collect()}
    assert risk == {"a": (1.0, 17.0, 35.0, 3, pytest.approx(12 / (35 / 24)), "warning"),
                    "b": (0.0, 0.0, 0.0, 1, None, "normal"), "d": (1.0, 6.0, 24.0, 1, 1.0, "notice")}


def test_bounds_are_sorted_and_halves_go_to_the_even_count(spark):
    quantiles = spark.createDataFrame([("a", ORIGIN, 1, 3.0, -1.0, 2.0, 0.5, 0.1, 1.7)],
                                      f"{KEYS}, energy_q05 double, energy_q50 double, energy_q95 double, busy_q05 double, busy_q50 double, busy_q95 double")
    capacity = spark.createDataFrame([("a", 5)], "station_id string, capacity int")
    bounds = forecast.forecast_bounds(quantiles, capacity)
    assert tuple(bounds.first())[3:] == (0.0, 2.0, 3.0, 0, 2, 4)  # 5 * (1 - 0.5) = 2.5 and 5 * (1 - 0.1) = 4.5
    samples = spark.createDataFrame([("a", ORIGIN, 1, 3.0, 2.5)], f"{KEYS}, energy_kwh double, avg_occupied double")
    got = {(r["target"], r["horizon"]): tuple(r)[2:] for r in forecast.interval_metrics(bounds, quantiles, samples, capacity).collect()}
    assert got["energy", "all"] == got["energy", "1"] == pytest.approx((1, (0.05 * 3 + 0.5 * 1 + 0.0) / 3, 1.0, 1.0, 1.0))


def test_models_are_chosen_from_forecasts_of_validation_days_alone(spark, monkeypatch):
    inputs, seen = ForecastInputs(spark, "unused"), []

    def predicted(self, days, hours, kept=()):
        seen.extend(r.split for r in days.collect())
        return days.select("split", F.lit(1).alias("horizon"), F.lit(2.0).alias("energy_kwh"), F.lit(0.0).alias("avg_occupied"),
                           forecast.zero_prediction().alias("seasonal"), F.struct(F.lit(2.0).alias("pred_energy_kwh"), F.lit(1.0).alias("pred_avg_occupied")).alias("ml"))

    monkeypatch.setattr(ForecastInputs, "predicted", predicted)
    inputs.known = spark.createDataFrame([("train",), ("val",), ("test",)], "split string")
    assert {r.target: r.model for r in inputs.choice.collect()} == {"energy_kwh": "ml", "avg_occupied": "seasonal"}
    assert seen == ["val"]


def test_trees_get_dense_inputs_also_for_rows_of_zeros(spark):
    got = []
    trees = SimpleNamespace(transform=lambda rows: got.extend(r["_x"] for r in rows.collect()) or rows)
    names = [f"c{i}" for i in range(9)]
    rows = spark.createDataFrame([(1.0, *[0.0] * 7, None)], ", ".join(f"{c} double" for c in names))
    forecast.with_predictions(rows, {"m": SimpleNamespace(stages=[VectorAssembler(inputCols=names, outputCol="_x", handleInvalid="keep"), trees])})
    assert isinstance(got[0], DenseVector) and list(got[0])[:8] == [1.0, *[0.0] * 7] and math.isnan(got[0][8])
