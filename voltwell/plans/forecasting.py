"""Forecasting jobs over the public session dataset and the operator's orders.

``ForecastInputs`` builds the cleaned sessions, the hourly panel, the
features and the backtest rows once per job and stores them as Parquet in the
shared checkpoint folder, so later stages read only the columns they need and a
lost executor recomputes only the current stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell import session
from voltwell.functions.timeparse import to_local_ntz, utc_literal
from voltwell.operators import forecast, loadgrid, orders, scenarios, sessions
from voltwell.sources import batch
from voltwell.sources.models import Trained, trained_once, training_key
from voltwell.sources.tables import Tables

#: Moment the point-in-time jobs are taken at unless told otherwise (UTC).
DEFAULT_NOW = "2027-01-01 00:00:00"
#: What a backtest hour holds besides its features.
LABELS = ("split", *forecast.TARGETS)


class ForecastInputs:
    """Shared, materialised inputs of the forecasting jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        session.prepare(spark)
        session.checkpoint_dir(spark)
        self.spark = spark
        self.tables = Tables(spark, folder)

    def _stored(self, name: str, rows: DataFrame) -> DataFrame:
        return batch.written(self.spark, "forecast-inputs", {name: rows})[name]

    @cached_property
    def registry(self) -> DataFrame:
        return self._stored("registry", sessions.station_registry(self.tables.site_registry))

    @cached_property
    def capacity(self) -> DataFrame:
        return self.registry.select("station_id", "capacity")

    @cached_property
    def clean(self) -> DataFrame:
        return self._stored("clean", sessions.clean_sessions(self.tables.session_log, self.tables.site_registry))

    @cached_property
    def panel(self) -> DataFrame:
        return self._stored("panel", sessions.hourly_panel(self.clean))

    @cached_property
    def origins(self) -> DataFrame:
        """Features of every station and daily origin."""
        return self._stored("origins", forecast.origin_features(self.clean, forecast.daily_origins(self.clean)))

    @cached_property
    def labelled(self) -> DataFrame:
        """Stations and daily origins with their split and 24 labels."""
        return self._stored("labelled", forecast.backtest_days(forecast.daily_origins(self.clean), self.panel))

    @cached_property
    def samples(self) -> DataFrame:
        return forecast.backtest_samples(self.labelled)

    @cached_property
    def known(self) -> DataFrame:
        """``labelled`` with the features of each origin and the station's capacity."""
        return self._stored("known", self.origins.join(self.labelled, ["station_id", "o"]).join(self.capacity, "station_id"))

    @cached_property
    def seasonal(self) -> DataFrame:
        return forecast.seasonal_forecast(self.panel, self.samples)

    def _trained(self, purpose: str, inputs: dict[str, DataFrame], train: Callable[[], Trained]) -> Trained:
        settings = {"splits": forecast.SPLITS, "features": forecast.FEATURES, "rounds": forecast.GBT_ROUNDS, "depth": forecast.GBT_DEPTH,
                    "rows": (forecast.GBT_MIN_ROWS, forecast.GBT_MAX_ROWS), "seed": forecast.GBT_SEED}
        return trained_once(self.spark, training_key(purpose, inputs, settings), train)

    @cached_property
    def models(self) -> dict:
        train = lambda: Trained(forecast.train_gbt_models(self.model_rows))
        return self._trained("means", {"sessions": self.clean}, train).models

    @cached_property
    def model_rows(self) -> DataFrame:
        """Features and labels of every backtest hour."""
        return forecast.features_by_hour(self.known.selectExpr("*", forecast.LABELLED), "capacity", *LABELS)

    def _dealt(self, days: DataFrame) -> DataFrame:
        """``days`` in several equal parts per core, as trees take long over few bytes and files would make uneven tasks."""
        return days.repartition(4 * self.spark.sparkContext.defaultParallelism)

    @cached_property
    def ml(self) -> DataFrame:
        days = self._dealt(self.known).selectExpr("*", forecast.LABELLED)
        return forecast.score_gbt(self.models, forecast.features_by_hour(days, "capacity"))

    @cached_property
    def usual(self) -> DataFrame:
        """Seasonal means of every station and weekday."""
        return self._stored("usual", forecast.usual_week(self.panel, self.capacity))

    def predicted(self, days: DataFrame, hours: str, kept: tuple[str, ...] = ()) -> DataFrame:
        """What the boosted trees (``ml``) and the seasonal means (``seasonal``) predict for the ``hours`` after each origin in ``days``."""
        rows = self._dealt(forecast.with_usual(days, self.usual)).selectExpr("*", hours).withColumn("seasonal", F.get("usual", F.col("horizon") - 1))
        kept = (*kept, "seasonal")
        ml = forecast.score_gbt(self.models, forecast.features_by_hour(rows, "capacity", *kept), kept)
        return ml.select(*forecast.KEYS, *kept, forecast.prediction().alias("ml"))

    @cached_property
    def backtest(self) -> DataFrame:
        """Labels and predictions of every backtest hour."""
        return self._stored("backtest", self.predicted(self.known, forecast.LABELLED, LABELS))

    @cached_property
    def choice(self) -> DataFrame:
        """Per target, the model with the lower validation error; only validation days are forecast for it."""
        checked = self.predicted(self.known.filter("split = 'val'"), forecast.LABELLED, LABELS)
        return self._chosen(checked)

    def _chosen(self, rows: DataFrame) -> DataFrame:
        return self._stored("choice", forecast.select_models(forecast.prediction_errors(rows, ["seasonal", "ml"])))

    @cached_property
    def weather(self) -> DataFrame:
        return sessions.weather_asof(self.tables.weather_obs)

    @cached_property
    def station_city(self) -> DataFrame:
        return sessions.station_city(self.registry, self.tables.weather_obs)

    @cached_property
    def sky(self) -> DataFrame:
        """Weather of every city and day."""
        return self._stored("sky", forecast.weather_days(self.weather))

    @cached_property
    def known_sky(self) -> DataFrame:
        """``known`` with the weather of each day."""
        return self._stored("known-sky", forecast.with_weather(self.known, self.station_city, self.sky))

    def quantiles_at(self, days: DataFrame, hours: str, kept: tuple[str, ...] = ()) -> DataFrame:
        """Quantile forecasts of the ``hours`` after each origin in ``days``, which hold the weather, and the station's capacity.

        The models are trained once for the same sessions and weather.
        """
        def rows(days: DataFrame, hours: str, kept: tuple[str, ...]) -> DataFrame:
            return forecast.quantile_rows(forecast.features_by_hour(days.selectExpr("*", hours), "capacity", "sky", *kept), kept)

        inputs = {"sessions": self.clean, "stations": self.registry, "weather": self.tables.weather_obs}
        trained = self._trained("quantiles", inputs, lambda: forecast.train_quantile_models(rows(self.known_sky, forecast.LABELLED, LABELS)))
        return forecast.quantile_forecast(trained, rows(self._dealt(days), hours, kept), ("station_id", "origin", "capacity", *kept))

    @cached_property
    def labelled_quantiles(self) -> DataFrame:
        """Quantile forecasts of every backtest hour beside its labels and the station's capacity."""
        return self.quantiles_at(self.known_sky, forecast.LABELLED, forecast.TARGETS)

    @cached_property
    def quantiles(self) -> DataFrame:
        return self.labelled_quantiles.drop("capacity", *forecast.TARGETS)

    def bounds(self) -> DataFrame:
        return forecast.decoded(self.labelled_quantiles)

    def interval_metrics(self) -> DataFrame:
        busy = F.col("avg_occupied") / F.greatest(F.col("capacity").cast("double"), F.lit(1.0))
        rows = self.labelled_quantiles.select("*", F.col("energy_kwh").alias("y_energy"), busy.alias("y_busy"))
        kept = ("y_energy", "y_busy", "busy_q05", "busy_q50", "busy_q95")
        return forecast.interval_errors(forecast.decoded(rows, kept))

    @cached_property
    def replay_origins(self) -> DataFrame:
        """Features and capacity of every eligible station at the replay origin."""
        eligible = forecast.eligible_at(self.clean, forecast.replay_origin(self.clean))
        return self._stored("replay", forecast.origin_features(self.clean, eligible).join(self.capacity, "station_id"))

    def metrics(self) -> DataFrame:
        self.choice = self._chosen(self.backtest.filter("split = 'val'"))  # the backtest holds the validation days already
        rows = forecast.selected_forecast(self.choice, self.backtest).withColumn("zero", forecast.zero_prediction())
        return forecast.prediction_errors(rows, ["zero", "seasonal", "ml", "selected"])


def station_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Valid registrations of the session dataset's station list."""
    session.prepare(spark)
    return sessions.station_registry(Tables(spark, folder).site_registry)


def station_registry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows that were refused, with the reason."""
    session.prepare(spark)
    return sessions.registry_rejects(Tables(spark, folder).site_registry)


def clean_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Year-shifted, validated sessions."""
    session.prepare(spark)
    t = Tables(spark, folder)
    return sessions.clean_sessions(t.session_log, t.site_registry)


def session_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Refused session rows with the reason."""
    session.prepare(spark)
    t = Tables(spark, folder)
    return sessions.session_rejects(t.session_log, t.site_registry)


def session_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the cleaned sessions."""
    session.prepare(spark)
    t = Tables(spark, folder)
    return sessions.session_profile(t.session_log, sessions.clean_sessions(t.session_log, t.site_registry))


def hourly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station hourly energy and occupancy panel."""
    return sessions.hourly_panel(ForecastInputs(spark, folder).clean)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cyclic calendar encodings of the panel hours."""
    return sessions.calendar_features(hourly_panel(spark, folder))


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """z-scored log energy with statistics from the training span."""
    return sessions.scale_features(ForecastInputs(spark, folder).panel)


def model_feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled energy, prices and weather, busy ratio and calendar per station and hour."""
    inputs = ForecastInputs(spark, folder)
    t = inputs.tables
    return sessions.model_feature_panel(inputs.panel, inputs.capacity, t.site_prices, t.weather_obs)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Chronological split of the panel hours."""
    return sessions.time_split(hourly_panel(spark, folder))


def sliding_samples(spark: SparkSession, folder: str) -> DataFrame:
    """24-hour history / 24-hour horizon samples within one split."""
    panel = ForecastInputs(spark, folder).panel
    return sessions.sliding_samples(panel, sessions.time_split(panel))


def busy_ratio_units(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy unit per station and the busy ratio it implies."""
    inputs = ForecastInputs(spark, folder)
    return sessions.busy_ratio_units(inputs.panel, inputs.capacity)


def weather_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather per city, forward then backward filled."""
    session.prepare(spark)
    return sessions.weather_asof(Tables(spark, folder).weather_obs)


def export_training_matrices(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write what external trainers read, as text files with a header, below ``target``; returns the volume matrix.

    The files are ``volume``, ``occupancy``, ``electricity_price`` and ``service_fee`` (hours by stations), ``weather``
    (hourly, by city) and ``station_info``.
    """
    inputs = ForecastInputs(spark, folder)
    target = target or batch.output_folder(spark, "training")
    # A matrix has one column per registered station, so their list has to fit in a header line.
    ids = [r.station_id for r in inputs.registry.select("station_id").orderBy("station_id").collect()]
    tables = loadgrid.training_matrices(inputs.panel, inputs.tables.site_prices, ids)
    for name, table in {**tables, "weather": inputs.weather, "station_info": inputs.registry}.items():
        table.write.option("header", True).csv(f"{target}/{name}")
    return tables["volume"]


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Leak-free features per station, daily origin and horizon."""
    return forecast.features_by_hour(ForecastInputs(spark, folder).origins.selectExpr("*", forecast.AHEAD))


def backtest_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled backtest rows per split."""
    return ForecastInputs(spark, folder).samples


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-mean forecasts of every backtest row."""
    return ForecastInputs(spark, folder).seasonal


def gbt_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree forecasts of every backtest row."""
    return ForecastInputs(spark, folder).ml


def quantile_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """5/50/95% forecasts of energy and busy ratio."""
    return ForecastInputs(spark, folder).quantiles


def forecast_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile forecasts clipped and decoded into free-pile counts."""
    return ForecastInputs(spark, folder).bounds()


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error metrics of the zero, seasonal, learned and selected models."""
    return ForecastInputs(spark, folder).metrics()


def interval_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Pinball loss, median errors and coverage of the quantile forecasts."""
    return ForecastInputs(spark, folder).interval_metrics()


def select_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per target, the model with the lower validation error."""
    return ForecastInputs(spark, folder).choice


def replay_origin(spark: SparkSession, folder: str) -> DataFrame:
    """The origin day with the most eligible stations."""
    return forecast.replay_origin(ForecastInputs(spark, folder).clean)


def _curve(inputs: ForecastInputs) -> DataFrame:
    both = inputs.predicted(inputs.replay_origins, forecast.AHEAD)
    selected = forecast.selected_forecast(inputs.choice, both)
    return forecast.forecast_curve(selected.select(*forecast.KEYS, "selected.*"), inputs.capacity)


def forecast_curve(spark: SparkSession, folder: str) -> DataFrame:
    """24-hour curve for every eligible station at the replay origin."""
    return _curve(ForecastInputs(spark, folder))


def forecast_curve_by_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """24-hour curve with 5, 50 and 95% bands and free piles for every eligible station at the replay origin."""
    inputs = ForecastInputs(spark, folder)
    days = forecast.with_weather(inputs.replay_origins, inputs.station_city, inputs.sky)
    busy = ("busy_q05", "busy_q50", "busy_q95")
    curve = forecast.decoded(inputs.quantiles_at(days, forecast.AHEAD), busy)
    return curve.select("station_id", F.col("horizon").alias("hour_ahead"), "energy_q05", "energy_q50", "energy_q95", *busy, "free_q05", "free_q50", "free_q95")


def load_scenarios(spark: SparkSession, folder: str, plans: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Every eligible station's next 24 hours under each plan of prices and weather, at the replay origin.

    A plan names the values that it sets for these hours; by default there is one that sets nothing, a cheap and a dear one.
    """
    inputs = ForecastInputs(spark, folder)
    t = inputs.tables
    load, sky = sessions.load_inputs(inputs.panel, inputs.capacity, t.site_prices, t.weather_obs)
    hours = inputs._stored("hours", load.join(sky, "hour"))
    origin = forecast.replay_origin(inputs.clean).checkpoint()
    used = {"sessions": inputs.clean, "stations": inputs.registry, "prices": t.site_prices, "weather": t.weather_obs}
    trained = inputs._trained(f"scenarios {scenarios.INPUTS} {scenarios.CHECKED_DAYS}", used, lambda: scenarios.train(hours, inputs.panel, origin))
    ahead = scenarios.hours_ahead(forecast.eligible_at(inputs.clean, origin))
    rows = scenarios.planned(scenarios.history(ahead, hours), scenarios.PLANS if plans is None else plans)
    return forecast.quantile_forecast(trained, rows, ("scenario", "station_id")).withColumnRenamed("horizon", "hour_ahead")


def forecast_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative load, peak and warning level per station."""
    return forecast.forecast_risk(_curve(ForecastInputs(spark, folder)))


def forecast_training(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole forecasting job: clean, panel, samples, fit, backtest, select, replay curve, quantiles with weather.

    Writes ``metrics``, ``curve``, ``bounds`` and ``interval_metrics`` below ``target`` and returns the metrics.
    """
    inputs = ForecastInputs(spark, folder)
    inputs.labelled_quantiles = inputs._stored("quantiles", inputs.labelled_quantiles)  # read for two tables
    written = batch.write_layers({
        "metrics": inputs.metrics(),
        "curve": _curve(inputs),
        "bounds": inputs.bounds(),
        "interval_metrics": inputs.interval_metrics(),
    }, target or batch.output_folder(spark, "forecast"))
    return spark.read.parquet(written["metrics"])


# ---------------------------------------------------------------------------
# The operator's own orders


def _snapshot(spark: SparkSession, folder: str):
    session.prepare(spark)
    t = Tables(spark, folder)
    return t, orders.order_snapshot(t.charge_orders)


def order_intervals(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Charging intervals of started orders."""
    t, snap = _snapshot(spark, folder)
    return loadgrid.order_intervals(snap, t.piles, utc_literal(now))


def order_interval_skips(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Started orders skipped when building intervals, by reason."""
    t, snap = _snapshot(spark, folder)
    return loadgrid.skipped_intervals(snap, t.piles, utc_literal(now))


def hourly_load_grid(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Dense hourly energy and busy-ratio grid for all stations."""
    t, snap = _snapshot(spark, folder)
    iv = loadgrid.order_intervals(snap, t.piles, utc_literal(now))
    return loadgrid.hourly_load_grid(iv, t.stations, t.piles)


def platform_load_forecast(spark: SparkSession, folder: str, origin: str = "2026-12-24 16:00:00") -> DataFrame:
    """Write the training data of the operator's own stations up to ``origin`` (UTC) and forecast their next 24 hours.

    The tables are ``load`` (energy and busy ratio), ``prices``, ``weather`` (all hourly) and ``stations``.
    """
    t, snap = _snapshot(spark, folder)
    session.checkpoint_dir(spark)
    moment = utc_literal(origin)
    ended = loadgrid.order_intervals(snap.filter(F.col("ended_at") <= moment), t.piles, moment)
    load = batch.written(spark, "load", {"load": loadgrid.hourly_load_grid(ended, t.stations, t.piles)})["load"]
    price = t.stations.select(F.col("id").alias("station_id"), F.col("price_per_kwh").cast("double").alias("e_price"), F.lit(0.0).alias("s_price"))
    sizes = t.piles.groupBy("station_id").agg(F.count(F.lit(1)).alias("piles"))
    batch.written(spark, "load", {
        "prices": load.select("station_id", "hour").join(price, "station_id"),
        "weather": sessions.weather_asof(t.weather_obs.filter(F.col("obs_time") <= to_local_ntz(moment))),
        "stations": t.stations.select(F.col("id").alias("station_id"), "latitude", "longitude").join(sizes, "station_id", "left").fillna(0, ["piles"]),
    })
    start = spark.range(1).select(F.unix_seconds(moment).alias("s")).first()["s"]
    return loadgrid.station_load_forecast(load, t.stations, t.piles, start)


def station_saturation(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """How close each station comes to running out of piles: its peak use, and how long every pile was taken."""
    t, snap = _snapshot(spark, folder)
    return loadgrid.station_saturation(loadgrid.order_intervals(snap, t.piles, utc_literal(now)), t.stations, t.piles)


def naive_load_estimate(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Rule-based next-24-hour load estimate and risk per station."""
    t, snap = _snapshot(spark, folder)
    return loadgrid.naive_load_estimate(snap, t.piles, t.stations, utc_literal(now))


def station_utilization_daily(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Share of each station's pile-hours spent charging, per local (UTC+8) day."""
    t, snap = _snapshot(spark, folder)
    iv = loadgrid.order_intervals(snap, t.piles, utc_literal(now))
    return loadgrid.station_utilization_daily(iv, t.piles)

