"""Learned forecasts: their errors on held-out days, and models that are trained once and found again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltwell.operators import forecast
from voltwell.plans import forecasting
from voltwell.sources import models

KEYS = ["station_id", "origin", "horizon"]


@pytest.fixture(scope="module")
def inputs(spark, mid_dir):
    return forecasting.ForecastInputs(spark, mid_dir)


def test_quantiles_cover_held_out_hours(inputs):
    test = inputs.samples.where("split = 'test'").join(inputs.quantiles, KEYS).join(inputs.capacity, "station_id").join(inputs.seasonal, KEYS)
    inside = lambda y, q: F.avg((y.between(F.col(f"{q}_q05"), F.col(f"{q}_q95"))).cast("int"))
    busy = F.col("avg_occupied") / F.greatest("capacity", F.lit(1))
    error = lambda p: F.avg(F.abs(F.col("energy_kwh") - F.col(p)))
    r = test.agg(F.count("*").alias("n"), inside(F.col("energy_kwh"), "energy").alias("energy"), inside(busy, "busy").alias("busy"),
                 error("energy_q50").alias("median"), error("pred_energy_kwh").alias("seasonal")).first()
    assert r["n"] > 1000 and 0.8 <= r["energy"] <= 0.98 and 0.8 <= r["busy"] <= 0.98
    assert r["median"] <= 1.1 * r["seasonal"]


def test_the_curve_uses_the_stored_models(spark, mid_dir, inputs, monkeypatch):
    inputs.quantiles  # trained by now
    monkeypatch.setattr(forecast, "train_quantile_models", lambda *a: pytest.fail("trained again"))
    curve = forecasting.forecast_curve_by_quantile(spark, mid_dir).cache()
    origin = forecast.replay_origin(inputs.clean).first()
    assert curve.count() == 24 * origin["eligible_stations"]
    same = inputs.quantiles.where(F.col("origin") == F.lit(origin["origin"])).drop("origin").withColumnRenamed("horizon", "hour_ahead")
    assert same.exceptAll(curve.select(*same.columns)).isEmpty()
    wrong = "not (0 <= energy_q05 and energy_q05 <= energy_q50 and energy_q50 <= energy_q95 and free_q05 <= free_q50 and free_q50 <= free_q95)"
    assert curve.where(wrong).isEmpty()


def test_models_are_stored_by_what_they_learned_from(spark, monkeypatch):
    monkeypatch.setattr(forecast, "GBT_ROUNDS", 2)
    rows = spark.range(400).select((F.col("id") % 7).cast("double").alias("x"), F.col("id").cast("double").alias("y"))
    calls = []

    def result(data, settings):
        def train():
            calls.append(1)
            return models.Trained({"m": forecast.fit_gbt(data, "y", ("x",))}, {"t": spark.range(len(calls))})
        monthly = models.trained_once(spark, models.training_key("test", {"rows": data}, settings), train)
        return monthly.models["m"].transform(rows).select("pred_y").first()[0], monthly.tables["t"].count()

    first = result(rows, {"depth": 1})
    assert result(rows.repartition(5), {"depth": 1}) == first and len(calls) == 1
    assert result(rows.limit(399), {"depth": 1})[1] == 2 and result(rows, {"depth": 2})[1] == 3


def test_what_models_learn_from_is_stored_once_per_origin(inputs):
    days = inputs.known.select("station_id", "o")
    assert days.count() == days.distinct().count() == inputs.samples.count() / 24
    features = inputs.model_rows.select(*KEYS, "split", *forecast.TARGETS)
    assert features.exceptAll(inputs.samples.select(*features.columns)).isEmpty() and features.count() == inputs.samples.count()


def test_days_meet_means_weather_and_capacity_before_they_become_hours(inputs):
    both = inputs.predicted(inputs.known, forecast.LABELLED, forecast.TARGETS)
    bands = inputs.quantiles_at(inputs.known_sky, forecast.LABELLED).drop("capacity")
    for hourly, most in ((both, 0), (bands, 1)):  # bands meet the errors of each horizon
        plan = hourly._jdf.queryExecution().optimizedPlan().toString()
        assert plan.split("Generate")[0].count("Join") == most
    got = both.select(*KEYS, *[F.round(f"seasonal.pred_{t}", 9) for t in forecast.TARGETS])
    want = inputs.seasonal.select(*KEYS, *[F.round(f"pred_{t}", 9) for t in forecast.TARGETS])
    assert got.exceptAll(want).isEmpty() and got.count() == want.count() > 0
