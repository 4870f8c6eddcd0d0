"""The public charging-session dataset: registry, cleaning and hourly panels.

Times in this dataset are zone-less local wall clocks (TIMESTAMP_NTZ).  The
jobs run with a UTC session, so wall clocks map one-to-one to epoch seconds
for interval arithmetic (``wall_seconds``).  Sessions are spread over hours by
exploding each session to the hours it overlaps, which keeps the work
proportional to the data and never pairs sessions with each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwell.functions.running import filled

#: Written years and the year they stand for; 2024 and 2025 are already shifted.
YEAR_SHIFT = {"0014": "2024", "2014": "2024", "0015": "2025", "2015": "2025", "2024": "2024", "2025": "2025"}
#: Weekday names, Monday first.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
#: Largest allowed gap between the stated and the computed duration, in hours.
DURATION_TOLERANCE_HOURS = 1.0 / 60.0
#: Start of the validation split and the default end of training.
DEFAULT_TRAIN_END = "2025-08-01 00:00:00"

DAY = 86400

_WALL_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
_BLANKS = r"^[ \t]+|[ \t]+$"


def wall_seconds(col: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ -> seconds since 1970-01-01 00:00 on that clock."""
    return F.unix_seconds(col.cast("timestamp"))


def wall_from_seconds(col: Column) -> Column:
    return F.timestamp_seconds(col).cast("timestamp_ntz")


def strip_blanks(col: Column) -> Column:
    """Trim spaces and tabs at both ends."""
    return F.regexp_replace(col, _BLANKS, "")


def shift_year(text: Column) -> Column:
    """Wall-clock text with its year shifted; other years, zones or bad text -> NULL."""
    s = F.trim(text)
    year = F.substring(s, 1, 4)
    # The shape fixes the place of each part, so it is matched once and parts are cut out.
    meant = F.coalesce(*[F.when(year.isin(*[w for w, m in YEAR_SHIFT.items() if m == to]), F.lit(to)) for to in dict.fromkeys(YEAR_SHIFT.values())])
    rebuilt = F.concat(meant, F.lit("-"), F.substring(s, 6, 5), F.lit(" "), F.substring(s, 12, 8))
    return F.when(s.rlike(_WALL_SHAPE), rebuilt.try_cast("timestamp_ntz"))


# ---------------------------------------------------------------------------
# Station registry

REGISTRY_FIELDS = ("station_id", "name", "address", "location_id", "station_type", "device_count")


def _registry_rows(registry: DataFrame) -> DataFrame:
    trimmed = registry.select(*[strip_blanks(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in REGISTRY_FIELDS])
    blank = F.lit(True)
    for c in REGISTRY_FIELDS:
        blank = blank & (F.col(c) == "")
    return trimmed.filter(~blank).distinct()


def station_registry_checked(registry: DataFrame) -> DataFrame:
    """Every distinct non-blank registry row with a reject reason (NULL when valid)."""
    rows = _registry_rows(registry)
    shape_ok = F.col("station_id").rlike(r"^[0-9]+$") & F.col("device_count").rlike(r"^[0-9]+$")
    variants = rows.filter(shape_ok).groupBy("station_id").agg(F.count(F.lit(1)).alias("_variants"))
    out = rows.join(variants, "station_id", "left")
    reason = (
        F.when(~F.col("station_id").rlike(r"^[0-9]+$"), F.lit("bad_station_id"))
        .when(~F.col("device_count").rlike(r"^[0-9]+$"), F.lit("bad_device_count"))
        .when(F.col("_variants") > 1, F.lit("conflicting_registration"))
    )
    return out.select(*REGISTRY_FIELDS, reason.alias("reason"))


def station_registry(registry: DataFrame) -> DataFrame:
    """One row per valid station: trimmed fields and integer capacity."""
    ok = station_registry_checked(registry).filter(F.col("reason").isNull())
    return ok.select(
        "station_id", "name", "address", "location_id", "station_type",
        F.col("device_count").cast("int").alias("capacity"),
    )


def registry_rejects(registry: DataFrame) -> DataFrame:
    return station_registry_checked(registry).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Sessions


def sessions_checked(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct session rows, shifted and typed, each with a reject reason (NULL when kept)."""
    rows = log.distinct()
    per_id = rows.groupBy("sessionId").agg(F.count(F.lit(1)).alias("_copies"))
    stations = station_registry(registry).select(
        F.col("station_id").alias("_sid"), F.col("capacity").alias("_capacity")
    )
    typed = rows.join(per_id, "sessionId").select(
        "*",
        shift_year(F.col("created")).alias("_created"),
        shift_year(F.col("ended")).alias("_ended"),
        F.trim(F.col("stationId")).alias("_station"),
    ).join(stations, F.col("_station") == F.col("_sid"), "left")
    hours = (wall_seconds(F.col("_ended")) - wall_seconds(F.col("_created"))) / F.lit(3600.0)
    reason = (
        F.when(F.col("_copies") > 1, F.lit("conflicting_rows"))
        .when(F.col("created").isNull() | F.col("ended").isNull() | F.col("kwhTotal").isNull(), F.lit("missing_value"))
        .when(F.col("_created").isNull() | F.col("_ended").isNull(), F.lit("bad_time"))
        .when(F.col("_ended") <= F.col("_created"), F.lit("non_positive_duration"))
        .when(F.col("kwhTotal") < 0, F.lit("negative_energy"))
        .when(F.col("_sid").isNull(), F.lit("unknown_station"))
        .when(F.col("_capacity") <= 0, F.lit("no_capacity"))
        .when(F.col("chargeTimeHrs").isNull() | (F.abs(F.col("chargeTimeHrs") - hours) > DURATION_TOLERANCE_HOURS),
              F.lit("duration_drift"))
    )
    weekday = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday(F.col("_created")) + 1)
    return typed.select(
        F.col("sessionId").alias("session_id"),
        F.col("_station").alias("station_id"),
        F.col("_created").alias("created"),
        F.col("_ended").alias("ended"),
        F.col("kwhTotal").alias("kwh"),
        hours.alias("duration_hours"),
        weekday.alias("weekday"),
        reason.alias("reason"),
    )


def clean_sessions(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Kept sessions: shifted years, valid station, consistent duration."""
    return sessions_checked(log, registry).filter(F.col("reason").isNull()).drop("reason")


def session_rejects(log: DataFrame, registry: DataFrame) -> DataFrame:
    return sessions_checked(log, registry).filter(F.col("reason").isNotNull())


def session_profile(log: DataFrame, clean: DataFrame) -> DataFrame:
    """One-row profile of the cleaned sessions."""
    raw_n = log.agg(F.count(F.lit(1)).alias("raw"))
    kept_ids = clean.select(F.col("session_id").alias("sessionId"))
    represented = log.join(kept_ids, "sessionId", "left_semi").agg(F.count(F.lit(1)).alias("represented"))
    prof = clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.countDistinct("station_id").cast("bigint").alias("stations"),
        F.min("created").alias("first_created"),
        F.max("ended").alias("last_ended"),
        F.count_if(F.col("kwh") == 0).cast("bigint").alias("zero_kwh"),
        F.count_if(F.col("duration_hours") > 24).cast("bigint").alias("over_24h"),
        F.countDistinct("duration_hours").cast("bigint").alias("distinct_durations"),
    )
    return prof.crossJoin(raw_n).crossJoin(represented).select(
        "sessions", "stations", "first_created", "last_ended", "zero_kwh", "over_24h",
        (F.col("raw") - F.col("represented")).cast("bigint").alias("rejected"), "distinct_durations",
    )


# ---------------------------------------------------------------------------
# Hourly panel


def _hour_floor(sec: Column) -> Column:
    return F.floor(sec / 3600) * 3600


def session_hours(clean: DataFrame) -> DataFrame:
    """Each session exploded to the hours it overlaps, with overlap seconds."""
    s, e = wall_seconds(F.col("created")), wall_seconds(F.col("ended"))
    base = clean.select("station_id", "kwh", s.alias("s"), e.alias("e"))
    hours = base.select(
        "*", F.explode(F.sequence(_hour_floor(F.col("s")), _hour_floor(F.col("e") - 1), F.lit(3600))).alias("h")
    )
    overlap = F.least(F.col("e"), F.col("h") + 3600) - F.greatest(F.col("s"), F.col("h"))
    return hours.select("station_id", "kwh", "s", "e", "h", overlap.alias("overlap"))


def hourly_panel(clean: DataFrame) -> DataFrame:
    """Per station and hour: energy, occupancy, label availability and evaluability.

    Hours with sessions meet the calendar as one row per station and day, so days are spread over all tasks before they
    become hours, and only hours with sessions are shuffled.
    """
    pieces = session_hours(clean)
    cells = pieces.groupBy("station_id", "h").agg(
        F.sum(F.col("kwh") * F.col("overlap") / (F.col("e") - F.col("s"))).alias("energy_kwh"),
        F.sum(F.col("overlap") / F.lit(3600.0)).alias("avg_occupied"),
        F.count_if((F.col("s") <= F.col("h")) & (F.col("h") < F.col("e"))).cast("double").alias("occupied_at_start"),
        F.max("e").alias("last_end"),
    )
    day = F.floor(F.col("h") / DAY) * DAY
    used = cells.groupBy("station_id", day.alias("d")).agg(F.map_from_entries(F.collect_list(F.struct(
        "h", F.struct("energy_kwh", "avg_occupied", "occupied_at_start", "last_end")))).alias("used"))
    spans = clean.groupBy("station_id").agg(
        F.min(wall_seconds(F.col("created"))).alias("lo"), F.max(wall_seconds(F.col("ended"))).alias("hi")
    )
    first, last = _hour_floor(F.col("lo")), F.ceil(F.col("hi") / 3600) * 3600 - 3600
    days = spans.select("station_id", first.alias("first"), last.alias("last")).select(
        "*", F.explode(F.sequence(F.floor(F.col("first") / DAY) * DAY, F.floor(F.col("last") / DAY) * DAY, F.lit(DAY))).alias("d"))
    bounds = spans.agg(F.min("lo").alias("g_lo"), F.max("hi").alias("g_hi"))
    hours = F.sequence(F.greatest("first", "d"), F.least(F.col("last"), F.col("d") + DAY - 3600), F.lit(3600))
    t = days.repartition("station_id", "d").join(used, ["station_id", "d"], "left").crossJoin(F.broadcast(bounds)).select(
        "station_id", "g_lo", "g_hi", "used", F.explode(hours).alias("h")).withColumn("cell", F.element_at("used", F.col("h")))
    return t.select(
        "station_id",
        wall_from_seconds(F.col("h")).alias("hour"),
        *[F.coalesce(F.col("cell")[c], F.lit(0.0)).alias(c) for c in ("energy_kwh", "avg_occupied", "occupied_at_start")],
        wall_from_seconds(F.greatest(F.col("h") + 3600, F.coalesce(F.col("cell")["last_end"], F.col("h") + 3600)))
        .alias("label_available_at"),
        ((F.col("h") >= F.col("g_lo")) & (F.col("h") + 3600 <= F.col("g_hi"))).alias("evaluable"),
    )


# ---------------------------------------------------------------------------
# Features over the panel


def calendar_columns(hour: Column) -> list[Column]:
    """Hour of day and weekday (Monday = 0) as points on a circle."""
    turns = {"hour": F.hour(hour) / 24, "dow": F.weekday(hour) / 7}
    return [f(F.lit(2 * math.pi) * turn).alias(f"{name}_{end}") for name, turn in turns.items() for end, f in (("sin", F.sin), ("cos", F.cos))]


def calendar_features(panel: DataFrame, holidays: list[str] | None = None) -> DataFrame:
    """Cyclic hour and weekday encodings (Monday = 0), weekend and holiday flags."""
    holiday_dates = [F.lit(x).cast("date") for x in (holidays or [])]
    is_holiday = F.to_date(F.col("hour")).isin(*holiday_dates) if holiday_dates else F.lit(False)
    return panel.select(
        "station_id",
        "hour",
        *calendar_columns(F.col("hour")),
        (F.weekday("hour") >= 5).alias("is_weekend"),
        is_holiday.alias("is_holiday"),
    )


def scale_features(panel: DataFrame, train_end: str = DEFAULT_TRAIN_END) -> DataFrame:
    """z-score of log(1 + energy) with mean and population sd from hours before ``train_end``."""
    end = F.lit(train_end).cast("timestamp_ntz")
    stats = panel.filter(F.col("hour") < end).agg(
        F.avg(F.log1p("energy_kwh")).alias("mu"), F.stddev_pop(F.log1p("energy_kwh")).alias("sd")
    )
    return panel.crossJoin(F.broadcast(stats)).select(
        "station_id", "hour", ((F.log1p("energy_kwh") - F.col("mu")) / (F.col("sd") + 1e-6)).alias("energy_z")
    )


def unscale_energy(z: Column, mu: Column, sd: Column) -> Column:
    """Inverse of ``scale_features``: expm1 of the de-standardised value, clipped at 0."""
    return F.greatest(F.lit(0.0), F.expm1(z * (sd + 1e-6) + mu))


def time_split(panel: DataFrame, train: float = 0.7, val: float = 0.1) -> DataFrame:
    """First int(T*train) distinct hours train, next int(T*val) val, rest test."""
    hours = panel.select("hour").distinct()
    # The distinct hours of the panel form a bounded calendar range.
    ranked = hours.select("hour", F.row_number().over(Window.orderBy("hour")).alias("i"),
                          F.count(F.lit(1)).over(Window.partitionBy()).alias("T"))
    n_train = F.floor(F.col("T") * train)
    n_val = F.floor(F.col("T") * val)
    return ranked.select(
        "hour",
        F.when(F.col("i") <= n_train, "train").when(F.col("i") <= n_train + n_val, "val").otherwise("test").alias("split"),
    )


def sliding_samples(panel: DataFrame, split: DataFrame, seq_len: int = 24, horizon: int = 24,
                    stride: int = 1) -> DataFrame:
    """Sample origins whose [t - seq_len h, t + horizon h) hours all exist in one split."""
    spans = panel.groupBy("station_id").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    first = split.select(F.col("hour").alias("_a"), F.col("split").alias("_sa"))
    last = split.select(F.col("hour").alias("_b"), F.col("split").alias("_sb"))
    t = panel.select("station_id", "hour").join(spans, "station_id")
    t = t.withColumn("_a", F.col("hour") - F.expr(f"INTERVAL {seq_len} HOURS")).withColumn(
        "_b", F.col("hour") + F.expr(f"INTERVAL {horizon - 1} HOURS")
    )
    t = t.filter((F.col("_a") >= F.col("lo")) & (F.col("_b") <= F.col("hi")))
    t = t.join(F.broadcast(first), "_a").join(F.broadcast(last), "_b").filter(F.col("_sa") == F.col("_sb"))
    if stride > 1:
        idx = F.floor((wall_seconds(F.col("hour")) - wall_seconds(F.col("lo"))) / 3600)
        t = t.filter(idx % stride == 0)
    return t.select("station_id", F.col("hour").alias("origin"), F.col("_sa").alias("split"))


def busy_ratio_units(occupancy: DataFrame, capacity: DataFrame, value: str = "occupied_at_start", kept: tuple[str, ...] = ()) -> DataFrame:
    """Detect each zone's occupancy unit and convert to a busy ratio in [0, 1]; ``kept`` names columns to keep.

    A zone is a ratio if its maximum is at most 1, a count if all values are
    whole and at most its capacity (the sum of its chargers), else a percent.
    """
    stats = occupancy.groupBy("station_id").agg(
        F.max(value).alias("_max"), F.bool_and(F.col(value) == F.floor(F.col(value))).alias("_whole")
    ).join(capacity.select("station_id", "capacity"), "station_id")
    unit = (
        F.when(F.col("_max") <= 1, F.lit("ratio"))
        .when(F.col("_whole") & (F.col("_max") <= F.col("capacity")), F.lit("count"))
        .otherwise(F.lit("percent"))
    )
    t = occupancy.join(stats.select("station_id", "capacity", unit.alias("unit")), "station_id")
    ratio = (
        F.when(F.col("unit") == "ratio", F.col(value))
        .when(F.col("unit") == "count", F.col(value) / F.greatest(F.col("capacity"), F.lit(1)))
        .otherwise(F.col(value) / 100.0)
    )
    return t.select("station_id", "hour", "unit", F.least(F.lit(1.0), F.greatest(F.lit(0.0), ratio)).alias("busy_ratio"), *kept)


# ---------------------------------------------------------------------------
# Weather

WEATHER_MEASURES = ("T", "P0", "P", "U", "nRAIN", "Td")


def weather_asof(weather: DataFrame) -> DataFrame:
    """Hourly weather per city: latest value at or before each hour, leading gap back-filled."""
    sec = wall_seconds(F.col("obs_time"))
    # Readings of a city's hour are brought together first, so no later step up to the hour's values shuffles them again.
    near = weather.filter("city IS NOT NULL").withColumn("h", F.ceil(sec / 3600) * 3600).repartition("city", "h")
    latest = near.groupBy("city", "h", "obs_time").agg(
        *[F.max_by(m, "reading_id").alias(m) for m in WEATHER_MEASURES]
    )
    per_bucket = latest.groupBy("city", "h").agg(
        *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("obs_time"))).alias(m) for m in WEATHER_MEASURES]
    )
    firsts = latest.groupBy("city").agg(
        F.min(_hour_floor(sec)).alias("lo"),
        F.max(_hour_floor(sec)).alias("hi"),
        *[F.min_by(m, F.when(F.col(m).isNotNull(), F.col("obs_time"))).alias(f"_first_{m}") for m in WEATHER_MEASURES],
    )
    spine = firsts.select("city", F.explode(F.sequence("lo", "hi", F.lit(3600))).alias("h"))
    t = spine.join(per_bucket, ["city", "h"], "left")
    # One window per city over that city's hours; the row count per city is the calendar length.
    w = Window.partitionBy("city").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    filled = t.select("city", "h", *[F.last(m, ignorenulls=True).over(w).alias(m) for m in WEATHER_MEASURES])
    return filled.join(firsts, "city").select(
        "city",
        wall_from_seconds(F.col("h")).alias("hour"),
        *[F.coalesce(F.col(m), F.col(f"_first_{m}")).alias(m) for m in WEATHER_MEASURES],
    )


def station_city(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Map dataset stations to weather cities by the city name that starts the address.

    The city list is the fixed set of weather cities, so it is broadcast.
    """
    return stations.join(F.broadcast(cities.select("city").distinct()),
                         F.col("address").startswith(F.col("city")), "left").groupBy("station_id").agg(
        F.min("city").alias("city")
    )


def align_and_fill(series: DataFrame, grid: DataFrame, key: str, time_col: str, values: list[str]) -> DataFrame:
    """Align a series to a grid by exact time, then fill forward, backward and finally with 0, month by month.

    ``grid`` holds (key, time) rows.
    """
    t = grid.select(key, time_col).join(series.select(key, time_col, *values), [key, time_col], "left")
    return filled(t, key, time_col, values, F.date_trunc("month", time_col))


PRICES = ("e_price", "s_price")


def load_inputs(panel: DataFrame, capacity: DataFrame, prices: DataFrame, weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Energy, busy ratio and prices per station and hour of ``panel``, and the weather of each of its hours, all unscaled.

    Gaps in a station's prices are filled from its other hours.  Weather is that of the first city for all stations; hours
    outside its range take the nearest hour in it.  Unknown prices and weather count as 0.
    """
    latest = prices.groupBy("station_id", "hour").agg(*[F.max_by(p, "price_id").alias(p) for p in PRICES])
    priced = align_and_fill(latest, panel, "station_id", "hour", list(PRICES))
    readings = weather_asof(weather.join(F.broadcast(weather.agg(F.min_by("city", "reading_id").alias("city"))), "city", "left_semi")).drop("city")
    span = readings.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))  # one row
    hours = panel.select("hour").distinct().join(F.broadcast(span)).select("hour", F.greatest("lo", F.least("hi", "hour")).alias("read_at"))
    outside = hours.join(readings.withColumnRenamed("hour", "read_at"), "read_at", "left").fillna(0.0, list(WEATHER_MEASURES)).drop("read_at")
    busy = F.col("avg_occupied") / F.greatest(F.col("capacity").cast("double"), F.lit(1.0))
    rows = panel.join(capacity.select("station_id", "capacity"), "station_id", "left").join(priced, ["station_id", "hour"]).select(
        "station_id", "hour", "energy_kwh", F.least(F.lit(1.0), F.greatest(F.lit(0.0), busy)).alias("busy_ratio"), *PRICES)
    return rows, outside


def model_feature_panel(panel: DataFrame, capacity: DataFrame, prices: DataFrame, weather: DataFrame, train_end: str = DEFAULT_TRAIN_END) -> DataFrame:
    """All inputs of a load model per station and hour of ``panel``.

    Columns ending in ``_z`` are z-scores whose mean and deviation come from hours before ``train_end`` alone: log energy
    and prices over panel rows (both prices together), weather over the different hours.  ``load_inputs`` says where prices
    and weather come from.
    """
    rows, outside = load_inputs(panel, capacity, prices, weather)
    rows = rows.select("station_id", "hour", F.log1p("energy_kwh").alias("energy"), "busy_ratio", *PRICES)
    early = F.col("hour") < F.lit(train_end).cast("timestamp_ntz")
    scale = lambda c, name: F.struct(F.avg(c).alias("mean"), (F.stddev_pop(c) + 1e-6).alias("sd")).alias(f"_{name}")
    energy = rows.where(early).agg(scale("energy", "energy"))
    price = rows.where(early).select(F.explode(F.array(*PRICES)).alias("price")).agg(scale("price", "price"))
    sky = outside.where(early).agg(*[scale(m, m) for m in WEATHER_MEASURES])
    scales = energy.join(price).join(sky)  # one row each
    z = lambda c, name: ((F.col(c) - F.col(f"_{name}.mean")) / F.col(f"_{name}.sd")).alias(f"{c}_z")
    return rows.join(outside, "hour").join(F.broadcast(scales)).select(
        "station_id", "hour", z("energy", "energy"), "busy_ratio", *[z(p, "price") for p in PRICES], *[z(m, m) for m in WEATHER_MEASURES],
        *calendar_columns(F.col("hour")), (F.weekday("hour") >= 5).alias("is_weekend"), F.lit(False).alias("is_holiday"))
