"""Leak-free features, backtests, models and metrics for 24-hour load forecasts.

Features at an origin only use sessions that arrived or ended by then.  Each
session is exploded to the few daily origins it can affect (its arrival,
its end and its active span, at most a week of midnights), so the feature
join is an equi-join on (station, origin) rather than a range join.
Features, labels and weather of a day meet as one row per station and origin,
which only becomes 24 hours where a model or a metric reads it.
Models are MLlib gradient-boosted trees; quantiles come from validation
residuals per horizon.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwell.operators.sessions import DAY, calendar_columns, wall_from_seconds, wall_seconds
from voltwell.sources.models import Trained

#: Look-back windows of the arrival and energy features, in hours.
WINDOWS = (1, 6, 24, 168)
#: Forecast horizon in hours.
HORIZON = 24
#: How a row per origin becomes one per hour: every hour ahead, or those of ``labels`` with their labels.
AHEAD, LABELLED = f"explode(sequence(1, {HORIZON})) AS horizon", "inline(labels)"
#: History and future a station needs around an origin.
HISTORY_DAYS = 7
#: Backtest splits by origin, end exclusive.
SPLITS = (("train", "2025-03-01", "2025-08-01"), ("val", "2025-08-01", "2025-09-01"), ("test", "2025-09-01", "2025-10-01"))
TRAIN_END = "2025-08-01 00:00:00"
#: Feature columns, in model order.
FEATURES = (
    "target_hour", "target_weekday", "is_weekend", "horizon",
    "arrivals_1", "arrivals_6", "arrivals_24", "arrivals_168",
    "kwh_1", "kwh_6", "kwh_24", "kwh_168", "active", "active_elapsed", "age_days",
)
TARGETS = ("energy_kwh", "avg_occupied")
#: Boosted-tree settings: rounds, leaves (depth 3 gives at most 8), rows per leaf, sample cap, seed.
GBT_ROUNDS, GBT_DEPTH, GBT_MIN_ROWS, GBT_MAX_ROWS, GBT_SEED = 70, 3, 40, 40000, 42
QUANTILES = (0.05, 0.5, 0.95)
#: Size of the summaries that residual quantiles are taken from.
SUMMARY_SIZE = 10_000
#: What the quantile models know of the hour ahead besides the features at the origin.
KNOWN_CALENDAR, KNOWN_WEATHER = ("hour_sin", "hour_cos", "dow_sin", "dow_cos"), ("T", "P0", "U", "nRAIN")
KEYS = ("station_id", "origin", "horizon")


def _midnight_ceil(sec: Column) -> Column:
    return F.ceil(sec / DAY) * DAY


def _midnight_floor(sec: Column) -> Column:
    return F.floor(sec / DAY) * DAY


def midnights(first: Column, last: Column) -> Column:
    """Midnights (wall seconds) from ``first`` to ``last``; NULL, so no rows when exploded, if there are none."""
    return F.when(first <= last, F.sequence(first, last, F.lit(DAY)))


def station_spans(clean: DataFrame) -> DataFrame:
    return clean.groupBy("station_id").agg(
        F.min(wall_seconds(F.col("created"))).alias("first_s"), F.max(wall_seconds(F.col("ended"))).alias("last_s")
    )


def daily_origins(clean: DataFrame) -> DataFrame:
    """Every midnight from a station's first arrival + 7 days to its last end - 24 hours."""
    spans = station_spans(clean)
    return spans.select(
        "station_id",
        F.explode(midnights(_midnight_ceil(F.col("first_s") + HISTORY_DAYS * DAY),
                            _midnight_floor(F.col("last_s") - HORIZON * 3600))).alias("o"),
    )


def origin_features(clean: DataFrame, origins: DataFrame) -> DataFrame:
    """Per (station_id, o) in ``origins`` (o in wall seconds): the origin-level features."""
    s, e = wall_seconds(F.col("created")), wall_seconds(F.col("ended"))
    base = clean.select("station_id", "kwh", s.alias("s"), e.alias("e"))
    longest = max(WINDOWS) * 3600
    # Arrivals: origins o with s <= o < s + 168h.
    arr = base.select("station_id", "s", F.explode(F.sequence(_midnight_ceil(F.col("s")),
                                                               _midnight_floor(F.col("s") + longest - 1),
                                                               F.lit(DAY))).alias("o"))
    arr_agg = arr.groupBy("station_id", "o").agg(
        *[F.count_if(F.col("o") - F.col("s") < w * 3600).cast("bigint").alias(f"arrivals_{w}") for w in WINDOWS]
    )
    # Energy of sessions that ended: origins o with e <= o < e + 168h.
    end = base.select("station_id", "e", "kwh", F.explode(F.sequence(_midnight_ceil(F.col("e")),
                                                                      _midnight_floor(F.col("e") + longest - 1),
                                                                      F.lit(DAY))).alias("o"))
    end_agg = end.groupBy("station_id", "o").agg(
        *[F.sum(F.when(F.col("o") - F.col("e") < w * 3600, F.col("kwh")).otherwise(0.0)).alias(f"kwh_{w}")
          for w in WINDOWS]
    )
    # Active sessions: origins o with s <= o < e.
    act = base.filter(_midnight_ceil(F.col("s")) <= F.col("e") - 1).select(
        "station_id", "s", F.explode(F.sequence(_midnight_ceil(F.col("s")), _midnight_floor(F.col("e") - 1),
                                                F.lit(DAY))).alias("o"))
    act_agg = act.groupBy("station_id", "o").agg(
        F.count(F.lit(1)).cast("bigint").alias("active"),
        F.avg((F.col("o") - F.col("s")) / 3600.0).alias("active_elapsed"),
    )
    first = station_spans(clean).select("station_id", "first_s")
    t = (origins.join(arr_agg, ["station_id", "o"], "left").join(end_agg, ["station_id", "o"], "left")
         .join(act_agg, ["station_id", "o"], "left").join(first, "station_id"))
    return t.select(
        "station_id",
        "o",
        *[F.coalesce(F.col(f"arrivals_{w}"), F.lit(0)).cast("bigint").alias(f"arrivals_{w}") for w in WINDOWS],
        *[F.coalesce(F.col(f"kwh_{w}"), F.lit(0.0)).alias(f"kwh_{w}") for w in WINDOWS],
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("active_elapsed", F.lit(0.0)).alias("active_elapsed"),
        ((F.col("o") - F.col("first_s")) / float(DAY)).alias("age_days"),
    )


def point_in_time_features(clean: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Features per (station, origin, horizon 1..24) from sessions known at the origin."""
    origins = daily_origins(clean) if origins is None else origins
    return features_by_hour(origin_features(clean, origins).selectExpr("*", AHEAD))


def features_by_hour(rows: DataFrame, *kept: str) -> DataFrame:
    """Features of each ``horizon`` in ``rows``, which hold the columns of ``origin_features``, and the columns in ``kept``."""
    hours = F.floor(F.col("o") / 3600) + F.col("horizon") - 1
    wd = F.pmod(F.floor(hours / 24) + 3, F.lit(7))  # 1970 began on a Thursday
    return rows.select(
        "station_id",
        wall_from_seconds(F.col("o")).alias("origin"),
        F.col("horizon").cast("int").alias("horizon"),
        F.pmod(hours, F.lit(24)).cast("int").alias("target_hour"),
        wd.cast("int").alias("target_weekday"),
        F.when(wd >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        *[f"arrivals_{w}" for w in WINDOWS],
        *[f"kwh_{w}" for w in WINDOWS],
        "active",
        "active_elapsed",
        "age_days",
        *kept,
    )


def backtest_days(origins: DataFrame, panel: DataFrame) -> DataFrame:
    """The (station_id, o) in ``origins`` whose 24 labels are evaluable and known within the split of ``o``.

    ``labels`` holds horizon, energy and occupancy of each hour.  A station has each hour once in ``panel``.
    """
    # Splits begin and end at midnight, so an hour is in the split of its day and ends within it.
    within = [(name, F.col("hour").between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"))
               & (F.col("label_available_at") <= F.lit(hi).cast("timestamp_ntz"))) for name, lo, hi in SPLITS]
    good = F.col("evaluable") & reduce(Column.__or__, [inside for _, inside in within])
    split = F.coalesce(*[F.when(inside, F.lit(name)) for name, inside in within])
    rows = panel.filter(good).select("station_id", split.alias("split"), wall_seconds(F.col("hour")).alias("s"), *TARGETS)
    label = F.struct((F.floor(F.col("s") % DAY / 3600) + 1).cast("int").alias("horizon"), *TARGETS)
    days = rows.groupBy("station_id", (F.col("s") - F.col("s") % DAY).alias("o"), "split").agg(F.collect_list(label).alias("labels"))
    return days.filter(F.size("labels") == HORIZON).join(origins, ["station_id", "o"], "left_semi")


def backtest_samples(days: DataFrame) -> DataFrame:
    """Labelled rows of ``backtest_days``, one per hour."""
    return days.selectExpr("station_id", "o", "split", LABELLED).select(
        "station_id", wall_from_seconds(F.col("o")).alias("origin"), "horizon", "split", *TARGETS)


def seasonal_forecast(panel: DataFrame, targets: DataFrame, train_end: str = TRAIN_END, kept: tuple[str, ...] = ()) -> DataFrame:
    """Mean by station x weekday x hour, falling back to weekday x hour, then overall; ``kept`` names columns to keep."""
    end = F.lit(train_end).cast("timestamp_ntz")
    fit = panel.filter(F.col("evaluable") & (F.col("label_available_at") <= end)).select(
        "station_id", F.weekday("hour").alias("wd"), F.hour("hour").alias("hh"), *TARGETS
    )
    fine = fit.groupBy("station_id", "wd", "hh").agg(*[F.avg(t).alias(f"f_{t}") for t in TARGETS])
    coarse = fit.groupBy("wd", "hh").agg(*[F.avg(t).alias(f"c_{t}") for t in TARGETS])
    overall = fit.agg(*[F.avg(t).alias(f"o_{t}") for t in TARGETS])
    tgt = targets.select(*KEYS, *kept).withColumn(
        "_h", F.col("origin") + F.make_dt_interval(hours=F.col("horizon") - 1)
    ).select(*KEYS, *kept, F.weekday("_h").alias("wd"), F.hour("_h").alias("hh"))
    t = tgt.join(fine, ["station_id", "wd", "hh"], "left").join(F.broadcast(coarse), ["wd", "hh"], "left").crossJoin(
        F.broadcast(overall))
    return t.select(
        *KEYS, *kept,
        *[F.coalesce(f"f_{x}", f"c_{x}", f"o_{x}").alias(f"pred_{x}") for x in TARGETS],
    )


def usual_week(panel: DataFrame, stations: DataFrame) -> DataFrame:
    """What ``seasonal_forecast`` predicts, as one row per station and ``weekday`` whose ``usual`` has a value per hour."""
    week = F.explode(F.sequence(F.lit(0), F.lit(6 * DAY), F.lit(DAY)))  # any seven days have each weekday once
    hours = stations.select("station_id", week.alias("o")).selectExpr("station_id", "o", AHEAD).select(
        "station_id", wall_from_seconds(F.col("o")).alias("origin"), "horizon")
    entries = F.array_sort(F.collect_list(F.struct("horizon", prediction().alias("usual"))))
    return seasonal_forecast(panel, hours).groupBy("station_id", F.weekday("origin").alias("weekday")).agg(entries["usual"].alias("usual"))


def with_usual(days: DataFrame, usual: DataFrame) -> DataFrame:
    """``days`` (station_id, o) with the values of ``usual_week`` for their weekday."""
    return days.withColumn("weekday", F.weekday(wall_from_seconds(F.col("o")))).join(usual, ["station_id", "weekday"], "left").drop("weekday")


def constrain(pred: DataFrame, capacity: DataFrame) -> DataFrame:
    """Energy and occupancy at least 0; occupancy at most the station's capacity."""
    return constrained(pred.join(capacity.select("station_id", "capacity"), "station_id", "left"))


def constrained(pred: DataFrame) -> DataFrame:
    """As ``constrain``, for rows that hold the ``capacity``, which is dropped."""
    cap = F.coalesce(F.col("capacity").cast("double"), F.lit(float("inf")))
    return pred.select(
        *[c for c in pred.columns if c not in ("capacity", "pred_energy_kwh", "pred_avg_occupied")],
        F.greatest(F.lit(0.0), F.col("pred_energy_kwh")).alias("pred_energy_kwh"),
        F.least(cap, F.greatest(F.lit(0.0), F.col("pred_avg_occupied"))).alias("pred_avg_occupied"),
    )


def training_rows(train: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """At most ``max_rows`` rows drawn with a fixed seed (the model's documented sample size).

    A seeded Bernoulli sample first cuts the rows to about 1.5 x ``max_rows``,
    so the final random top-``max_rows`` only merges a small set.
    """
    n = train.count()
    if n > max_rows:
        train = train.sample(False, min(1.0, 1.5 * max_rows / n), seed)
    return train.withColumn("_r", F.rand(seed)).orderBy("_r").limit(max_rows).drop("_r")


def fit_gbt(train: DataFrame, label: str, features: tuple[str, ...] = FEATURES, loss: str = "absolute"):
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="_x", labelCol=label, predictionCol=f"pred_{label}", maxIter=GBT_ROUNDS,
                       maxDepth=GBT_DEPTH, minInstancesPerNode=GBT_MIN_ROWS, seed=GBT_SEED, lossType=loss)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def with_predictions(rows: DataFrame, models: dict) -> DataFrame:
    """``rows`` with the prediction of each ``fit_gbt`` model; the models have the same inputs, which are assembled once.

    Trees look inputs up by their place, which takes a search in the sparse vectors that an assembler makes of rows with many
    zeros, so rows become dense ones here.
    """
    inputs = next(iter(models.values())).stages[0].getInputCols()
    rows = rows.withColumn("_x", array_to_vector(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in inputs])))
    for model in models.values():
        rows = model.stages[1].transform(rows)
    return rows.drop("_x")


def train_gbt_models(rows: DataFrame) -> dict:
    """One fitted boosted-tree pipeline per target, trained on the train split of labelled features."""
    rows = rows.filter(F.col("split") == "train").select(*TARGETS, *[F.col(c).cast("double").alias(f"x_{c}") for c in FEATURES])
    train = training_rows(rows, GBT_MAX_ROWS, GBT_SEED).cache()
    return {target: fit_gbt(train, target, tuple(f"x_{c}" for c in FEATURES)) for target in TARGETS}


def score_gbt(models: dict, features: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Constrained predictions of both targets for every row of features and ``capacity``; ``kept`` names columns to keep."""
    scored = features.select(*KEYS, "capacity", *kept, *[F.col(c).cast("double").alias(f"x_{c}") for c in FEATURES])
    scored = with_predictions(scored, models)
    return constrained(scored.select(*KEYS, "capacity", *kept, *[f"pred_{t}" for t in TARGETS]))


def residual_quantiles(scored: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Per horizon, the 5% and 95% quantiles of label - prediction for each label, from one pass over ``scored``.

    They come from a summary that tasks build and merge, so no task holds all residuals of a horizon.  The share of
    residuals below a result is off by at most 1 / SUMMARY_SIZE.
    """
    levels = F.array(F.lit(QUANTILES[0]), F.lit(QUANTILES[2]))
    return scored.groupBy("horizon").agg(*[
        F.percentile_approx(F.col(label) - F.col(f"pred_{label}"), levels, SUMMARY_SIZE).alias(f"_r_{label}") for label in labels])


def weather_days(weather: DataFrame) -> DataFrame:
    """``sky`` of each city and day ``o``: what KNOWN_WEATHER was, by horizon."""
    o = _midnight_floor(wall_seconds(F.col("hour")))
    entry = F.struct((F.hour("hour") + 1).alias("horizon"), F.struct(*KNOWN_WEATHER))
    return weather.groupBy("city", o.alias("o")).agg(F.map_from_entries(F.collect_list(entry)).alias("sky"))


def with_weather(days: DataFrame, station_city: DataFrame, by_day: DataFrame) -> DataFrame:
    """``days`` (station_id, o) with the ``sky`` of the station's city, from the rows of ``weather_days``."""
    return days.join(station_city, "station_id", "left").join(by_day, ["city", "o"], "left").drop("city")


def quantile_rows(features: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """``features`` with what is known of the hour ahead: its place in the calendar, and weather (0 where there is none).

    ``features`` hold ``capacity`` and ``sky`` of ``with_weather``; ``kept`` names more columns to keep.
    """
    hour = F.col("origin") + F.make_dt_interval(hours=F.col("horizon") - 1)
    rows = features.select("*", *calendar_columns(hour), F.element_at("sky", F.col("horizon")).alias("now"))
    return rows.select("station_id", "origin", F.col("horizon").alias("ahead"), "capacity", *kept,
                       *[F.col(c).cast("double").alias(c) for c in FEATURES], *KNOWN_CALENDAR,
                       *[F.coalesce(F.col("now")[c].cast("double"), F.lit(0.0)).alias(c) for c in KNOWN_WEATHER])


def train_quantile_models(rows: DataFrame) -> Trained:
    """Medians of energy and busy ratio, fitted on train rows, and the spread of their errors on validation rows.

    The medians are boosted trees with absolute loss over ``rows``: those of ``quantile_rows`` with split and labels.  Busy
    ratio = occupancy / capacity.
    """
    labelled = rows.withColumn("busy", F.col("avg_occupied") / F.greatest(F.col("capacity").cast("double"), F.lit(1.0)))
    train = training_rows(labelled.filter(F.col("split") == "train"), GBT_MAX_ROWS, GBT_SEED).cache()
    inputs = (*FEATURES, *KNOWN_CALENDAR, *KNOWN_WEATHER)
    models = {label: fit_gbt(train, label, inputs) for label in ("energy_kwh", "busy")}
    scored = with_predictions(labelled.filter(F.col("split") == "val"), models)
    return Trained(models, {"errors": residual_quantiles(scored, models)})


def quantile_forecast(trained: Trained, rows: DataFrame, keys: tuple[str, ...] = ("station_id", "origin")) -> DataFrame:
    """5/50/95% forecasts of energy and busy ratio for each row of ``quantile_rows``; ``keys`` are kept beside the horizon.

    The outer quantiles add the 5% and 95% errors of the same horizon to the median.
    """
    scored = with_predictions(rows, trained.models)
    t = scored.join(F.broadcast(trained.tables["errors"]), "horizon", "left")  # one row per horizon

    def band(label: str, most: float) -> Column:
        off = [F.coalesce(F.col(f"_r_{label}")[0], F.lit(0.0)), F.lit(0.0), F.coalesce(F.col(f"_r_{label}")[1], F.lit(0.0))]
        return F.array_sort(F.array(*[F.least(F.lit(most), F.greatest(F.lit(0.0), F.col(f"pred_{label}") + x)) for x in off]))

    bands = {"energy": band("energy_kwh", float("inf")), "busy": band("busy", 1.0)}
    return t.select(*keys, F.col("ahead").cast("int").alias("horizon"),
                    *[q[i].alias(f"{name}_q{level}") for name, q in bands.items() for i, level in enumerate(("05", "50", "95"))])


def forecast_bounds(quantiles: DataFrame, capacity: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Clip and sort quantiles; free piles = capacity * (1 - busy) to the nearest whole pile (a half to the even one), bounds swapped.

    ``kept`` names columns to keep.
    """
    return decoded(quantiles.join(capacity.select("station_id", "capacity"), "station_id", "left"), kept)


def decoded(quantiles: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """As ``forecast_bounds``, for rows that hold the ``capacity``."""
    e = F.array_sort(F.array(*[F.greatest(F.lit(0.0), F.col(f"energy_q{q}")) for q in ("05", "50", "95")]))
    b = F.array_sort(F.array(*[F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col(f"busy_q{q}")))
                               for q in ("05", "50", "95")]))
    cap = F.col("capacity").cast("double")
    return quantiles.select(
        "station_id", "origin", F.col("horizon").cast("int").alias("horizon"),
        e[0].alias("energy_q05"), e[1].alias("energy_q50"), e[2].alias("energy_q95"),
        F.bround(cap * (1 - b[2])).cast("int").alias("free_q05"),
        F.bround(cap * (1 - b[1])).cast("int").alias("free_q50"),
        F.bround(cap * (1 - b[0])).cast("int").alias("free_q95"),
        *kept,
    )


def _horizon_sets(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "hz",
        F.explode(F.array_compact(F.array(
            F.lit("all"), *[F.when(F.col("horizon") == h, F.lit(str(h))) for h in (1, 6, 24)]
        ))),
    )


def prediction() -> Column:
    """Both predictions of a model as one value."""
    return F.struct(*[f"pred_{t}" for t in TARGETS])


def zero_prediction() -> Column:
    return F.struct(*[F.lit(0.0).alias(f"pred_{t}") for t in TARGETS])


def zero_forecast(samples: DataFrame) -> DataFrame:
    return samples.select(*KEYS, F.inline(F.array(zero_prediction())))


def forecast_metrics(samples: DataFrame, predictions: dict[str, DataFrame]) -> DataFrame:
    """n, MAE, RMSE and non-zero MAE by split, model, target and horizon set."""
    rows = samples
    for model, pred in predictions.items():
        rows = rows.join(pred.select(*KEYS, prediction().alias(model)), list(KEYS), "left")
    return prediction_errors(rows, list(predictions))


def prediction_errors(rows: DataFrame, models: list[str]) -> DataFrame:
    """As ``forecast_metrics``, for labelled rows with a column per model: its ``prediction``, or null if it has none.

    Errors are added up per split and horizon first, so rows are read once and never multiplied.
    """
    def sums(model: str, target: str) -> Column:
        err = F.col(model)[f"pred_{target}"] - F.col(target)
        some = F.when(F.col(target) > 0, F.abs(err))
        return F.struct(F.lit(model).alias("model"), F.lit(target).alias("target"), F.count(model).alias("n"), F.count(err).alias("known"), F.sum(F.abs(err)).alias("off"),
                        F.sum(err * err).alias("square"), F.count(some).alias("some"), F.sum(some).alias("some_off"))

    each = rows.groupBy("split", "horizon").agg(F.array(*[sums(m, t) for m in models for t in TARGETS]).alias("sums"))
    mean = lambda total, n: F.try_divide(F.sum(total), F.sum(n))
    return _horizon_sets(each.select("split", "horizon", F.inline("sums")).filter("n > 0")).groupBy("split", "model", "target", F.col("hz").alias("horizon")).agg(
        F.sum("n").alias("n"), mean("off", "known").alias("mae"), F.sqrt(mean("square", "known")).alias("rmse"), mean("some_off", "some").alias("nonzero_mae"))


def select_models(metrics: DataFrame) -> DataFrame:
    """Per target: 'ml' when its validation MAE is strictly lower than seasonal's."""
    v = metrics.filter((F.col("split") == "val") & (F.col("horizon") == "all") & F.col("model").isin("seasonal", "ml"))
    w = v.groupBy("target").agg(
        F.max(F.when(F.col("model") == "seasonal", F.col("mae"))).alias("s"),
        F.max(F.when(F.col("model") == "ml", F.col("mae"))).alias("m"),
    )
    ml_wins = F.col("m").isNotNull() & (F.col("m") < F.col("s"))
    return w.select(
        "target",
        F.when(ml_wins, "ml").otherwise("seasonal").alias("model"),
        F.when(ml_wins, F.col("m")).otherwise(F.col("s")).alias("val_mae"),
    )


def selected_forecast(choice: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of the chosen model per target as ``selected``; they hold ``seasonal`` and ``ml``.

    The choice has one row per target and is broadcast.
    """
    picks = {r: F.first(F.when(F.col("target") == r, F.col("model")), ignorenulls=True) for r in TARGETS}
    flags = choice.agg(*[picks[t].alias(f"m_{t}") for t in TARGETS])
    chosen = [F.when((F.col(f"m_{t}") == "ml") & F.col("ml")[f"pred_{t}"].isNotNull(), F.col("ml")[f"pred_{t}"])
              .otherwise(F.col("seasonal")[f"pred_{t}"]).alias(f"pred_{t}") for t in TARGETS]
    return rows.crossJoin(F.broadcast(flags)).select(*rows.columns, F.struct(*chosen).alias("selected"))


def interval_metrics(bounds: DataFrame, quantiles: DataFrame, samples: DataFrame, capacity: DataFrame) -> DataFrame:
    """Pinball loss (mean over 5/50/95%), MAE and RMSE of the median, inclusive coverage."""
    lab = samples.join(capacity.select("station_id", "capacity"), "station_id").select(
        "station_id", "origin", "horizon", F.col("energy_kwh").alias("y_energy"),
        (F.col("avg_occupied") / F.greatest(F.col("capacity").cast("double"), F.lit(1.0))).alias("y_busy"),
    )
    q = bounds.select("station_id", "origin", "horizon", "energy_q05", "energy_q50", "energy_q95").join(
        quantiles.select("station_id", "origin", "horizon", "busy_q05", "busy_q50", "busy_q95"),
        ["station_id", "origin", "horizon"],
    ).join(lab, ["station_id", "origin", "horizon"])
    return interval_errors(q)


def interval_errors(rows: DataFrame) -> DataFrame:
    """As ``interval_metrics``, for rows that hold the quantiles and the labels ``y_energy`` and ``y_busy``.

    Errors are added up per horizon first, so rows are read once and never multiplied.
    """
    def sums(target: str) -> Column:
        y, low, median, high = [F.col(f"{name}_{target}" if name == "y" else f"{target}_{name}") for name in ("y", "q05", "q50", "q95")]
        pinball = lambda tau, q: F.greatest((y - q) * tau, (y - q) * (tau - 1))
        loss, err = (pinball(0.05, low) + pinball(0.5, median) + pinball(0.95, high)) / 3, median - y
        return F.struct(F.lit(target).alias("target"), F.count(F.lit(1)).alias("n"), F.count(loss).alias("priced"), F.sum(loss).alias("loss"), F.count(err).alias("known"),
                        F.sum(F.abs(err)).alias("off"), F.sum(err * err).alias("square"), F.count_if((y >= low) & (y <= high)).alias("inside"))

    each = rows.groupBy("horizon").agg(F.array(sums("energy"), sums("busy")).alias("sums")).select("horizon", F.inline("sums"))
    mean = lambda total, n: F.try_divide(F.sum(total), F.sum(n))
    return _horizon_sets(each).groupBy("target", F.col("hz").alias("horizon")).agg(
        F.sum("n").alias("n"), mean("loss", "priced").alias("pinball"), mean("off", "known").alias("mae"), F.sqrt(mean("square", "known")).alias("rmse"),
        mean("inside", "n").alias("coverage"))


def replay_origin(clean: DataFrame) -> DataFrame:
    """The midnight with the most stations having 7 days before and 24 hours after; latest on ties."""
    spans = station_spans(clean)
    bounds = clean.agg(F.min(wall_seconds(F.col("created"))).alias("lo"), F.max(wall_seconds(F.col("ended"))).alias("hi"))
    eligible = spans.crossJoin(F.broadcast(bounds)).select(
        "station_id",
        F.explode(midnights(
            F.greatest(_midnight_ceil(F.col("first_s") + HISTORY_DAYS * DAY), _midnight_ceil(F.col("lo"))),
            F.least(_midnight_floor(F.col("last_s") - HORIZON * 3600), _midnight_floor(F.col("hi"))))).alias("o"),
    )
    counts = eligible.groupBy("o").agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.max_by("o", F.struct("n", "o")).alias("o"), F.max("n").alias("n"))
    return best.filter(F.col("o").isNotNull()).select(
        wall_from_seconds(F.col("o")).alias("origin"), F.col("n").cast("bigint").alias("eligible_stations")
    )


def eligible_at(clean: DataFrame, origin: DataFrame) -> DataFrame:
    """(station_id, o) for stations eligible at the chosen origin."""
    spans = station_spans(clean)
    o = origin.select(wall_seconds(F.col("origin")).alias("o"))
    return spans.crossJoin(F.broadcast(o)).filter(
        (F.col("first_s") <= F.col("o") - HISTORY_DAYS * DAY) & (F.col("last_s") >= F.col("o") + HORIZON * 3600)
    ).select("station_id", "o")


def forecast_curve(pred: DataFrame, capacity: DataFrame) -> DataFrame:
    """Hourly energy, occupancy, busy ratio and idle piles per station, four places."""
    t = constrain(pred, capacity).join(capacity.select("station_id", "capacity"), "station_id")
    cap = F.greatest(F.col("capacity").cast("double"), F.lit(1.0))
    busy = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("pred_avg_occupied") / cap))
    return t.select(
        "station_id",
        F.col("horizon").cast("int").alias("hour_ahead"),
        F.round(F.col("pred_energy_kwh"), 4).alias("energy_kwh"),
        F.round(F.col("pred_avg_occupied"), 4).alias("occupancy"),
        F.round(busy, 4).alias("busy_ratio"),
        F.round(F.col("capacity") * (1 - busy), 4).alias("idle_piles"),
    )


def forecast_risk(curve: DataFrame) -> DataFrame:
    """Cumulative 1/6/24 h load, peak hour, peak-to-mean ratio and warning level."""
    agg = curve.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("hour_ahead") <= 1, F.col("energy_kwh")).otherwise(0.0)).alias("load_1"),
        F.sum(F.when(F.col("hour_ahead") <= 6, F.col("energy_kwh")).otherwise(0.0)).alias("load_6"),
        F.sum(F.when(F.col("hour_ahead") <= 24, F.col("energy_kwh")).otherwise(0.0)).alias("load_24"),
        F.max_by("hour_ahead", F.struct(F.col("busy_ratio"), -F.col("hour_ahead"))).alias("peak_hour"),
        F.max("busy_ratio").alias("_peak_busy"),
        F.max("energy_kwh").alias("_peak_energy"),
        F.avg("energy_kwh").alias("_mean_energy"),
        F.max(F.when(F.col("hour_ahead") == 1, F.col("idle_piles"))).alias("_idle_1"),
    )
    level = (
        F.when((F.col("_idle_1") < 1) | (F.col("_peak_busy") >= 0.9), "warning")
        .when(F.col("_peak_busy") >= 0.6, "notice")
        .otherwise("normal")
    )
    return agg.filter(F.col("_n") == HORIZON).select(
        "station_id", "load_1", "load_6", "load_24", F.col("peak_hour").cast("int").alias("peak_hour"),
        F.when(F.col("_mean_energy") != 0, F.col("_peak_energy") / F.col("_mean_energy")).alias("peak_to_mean"),
        level.alias("level"),
    )
