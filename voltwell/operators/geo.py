"""Geographic questions about stations: regions, containment, distance, graphs.

Region shapes are a small fixed table and are broadcast; containment is a
bounding-box join followed by an even-odd ring test written with Spark's
higher-order array functions, so it runs in the JVM over each candidate row.
Distance searches use a three-dimensional grid on the unit sphere: points
within an arc of ``s`` km lie in the 27 grid cells of size ``s`` around a
point, which makes neighbour search an equi-join on cell keys.  Cells grow
only for stations that still lack neighbours, so dense areas are answered
with small cells and the search stays exact without a candidate cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwell.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_coordinates
from voltwell.functions.ranking import with_position

#: Trailing administrative suffixes dropped from region names.
REGION_SUFFIXES = ("自治区", "省", "市")
#: Side of the cells that regions are cut into, in degrees.
CELL_DEG = 0.25
POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


# ---------------------------------------------------------------------------
# Regions


def region_shapes(shapes: DataFrame) -> DataFrame:
    """Named Polygon/MultiPolygon features as (feature_seq, name, adcode, polygons)."""
    j = F.col("feature_json")
    gtype = F.get_json_object(j, "$.geometry.type")
    coords = F.get_json_object(j, "$.geometry.coordinates")
    name = F.get_json_object(j, "$.properties.name")
    polygons = F.when(gtype == "Polygon", F.array(F.from_json(coords, POLYGON))).when(
        gtype == "MultiPolygon", F.from_json(coords, MULTIPOLYGON))
    return shapes.select(
        "feature_seq", name.alias("name"), F.get_json_object(j, "$.properties.adcode").alias("adcode"),
        polygons.alias("polygons"),
    ).filter((F.coalesce(F.col("name"), F.lit("")) != "") & F.col("polygons").isNotNull())


def short_name(name: Column) -> Column:
    return F.regexp_replace(name, "(" + "|".join(REGION_SUFFIXES) + ")$", "")


def region_bounds(shapes: DataFrame) -> DataFrame:
    """Region id, short name, bounding box and centre of each named polygon feature."""
    r = region_shapes(shapes)
    points = F.flatten(F.flatten(F.col("polygons")))
    lons = F.transform(points, lambda p: p[0])
    lats = F.transform(points, lambda p: p[1])
    t = r.select("feature_seq", "name", "adcode",
                 F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
                 F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"))
    return t.select(
        "feature_seq",
        F.coalesce(F.when(F.col("adcode") != "", F.col("adcode")), F.col("name")).alias("region_id"),
        "name",
        short_name(F.col("name")).alias("short_name"),
        "min_lon", "min_lat", "max_lon", "max_lat",
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("center_lon"),
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("center_lat"),
    )


def _ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd test of one ring; a point on an edge counts as inside."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)

    def edge(i):
        a, b = ring[i], ring[(i + 1) % n]
        return F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2"))

    edges = F.transform(idx, edge)

    def on_edge(e):
        cross = (e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1)
        return (F.abs(cross) <= 1e-12) & (x >= F.least(e.x1, e.x2)) & (x <= F.greatest(e.x1, e.x2)) & (
            y >= F.least(e.y1, e.y2)) & (y <= F.greatest(e.y1, e.y2))

    def crosses(e):
        return ((e.y1 > y) != (e.y2 > y)) & (x < (e.x2 - e.x1) * (y - e.y1) / (e.y2 - e.y1) + e.x1)

    crossings = F.size(F.filter(edges, crosses))
    return F.exists(edges, on_edge) | (crossings % 2 == 1)


def _contains(polygons: Column, x: Column, y: Column) -> Column:
    """Point inside any polygon, each by the even-odd rule over all of its rings."""
    return F.exists(polygons, lambda poly: F.size(F.filter(poly, lambda ring: _ring_contains(ring, x, y))) % 2 == 1)


def station_points(stations: DataFrame) -> DataFrame:
    """Stations with coordinates, NULL where out of range."""
    ok = valid_coordinates(F.col("latitude"), F.col("longitude"))
    return stations.select(
        F.col("id").alias("station_id"), F.trim(F.col("province")).alias("province"),
        F.when(ok, F.col("longitude")).alias("lon"), F.when(ok, F.col("latitude")).alias("lat"),
    )


def region_cells(shapes: DataFrame, size: float = CELL_DEG) -> DataFrame:
    """Square cells that a region covers or touches: ``feature_seq, cell_x, cell_y, border``.

    Where no edge passes through a cell all its points lie on the same side, so one test of its middle decides for all.
    The number of cells depends on the shapes alone.
    """
    cell = lambda v: F.floor(v / size).cast("int")
    regions = region_shapes(shapes).join(region_bounds(shapes).select("feature_seq", "min_lon", "min_lat", "max_lon", "max_lat"), "feature_seq")
    ring = F.col("ring")
    ends = regions.select("feature_seq", F.explode(F.flatten("polygons")).alias("ring")).select("feature_seq", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(ring) - 1), lambda i: F.array_sort(F.array(ring[i], ring[(i + 1) % F.size(ring)])))).alias("e"))
    x1, y1, x2, y2 = (F.col("e")[i][j] for i in (0, 1) for j in (0, 1))
    # A margin far below the size of a cell keeps points on an edge in a border cell whatever the rounding.
    margin = size * 1e-6
    columns = ends.select("feature_seq", x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"),
                          F.explode(F.sequence(cell(x1 - margin), cell(x2 + margin))).alias("cell_x"))
    height = lambda x: F.when(F.col("x2") > F.col("x1"), F.col("y1") + (F.col("y2") - F.col("y1")) * (F.greatest("x1", F.least("x2", x)) - F.col("x1"))
                              / (F.col("x2") - F.col("x1")))
    left, right = height(F.col("cell_x") * size - margin), height((F.col("cell_x") + 1) * size + margin)
    upright = F.col("x2") == F.col("x1")
    low = F.when(upright, F.least("y1", "y2")).otherwise(F.least(left, right))
    high = F.when(upright, F.greatest("y1", "y2")).otherwise(F.greatest(left, right))
    border = columns.select("feature_seq", "cell_x", F.explode(F.sequence(cell(low - margin), cell(high + margin))).alias("cell_y")).distinct()
    box = regions.select("feature_seq", "polygons", F.explode(F.sequence(cell(F.col("min_lon")), cell(F.col("max_lon")))).alias("cell_x"), "min_lat", "max_lat")
    box = box.select("feature_seq", "polygons", "cell_x", F.explode(F.sequence(cell(F.col("min_lat")), cell(F.col("max_lat")))).alias("cell_y"))
    middle = [(F.col(c) + 0.5) * size for c in ("cell_x", "cell_y")]
    inside = box.join(border, ["feature_seq", "cell_x", "cell_y"], "left_anti").filter(_contains(F.col("polygons"), *middle))
    return border.withColumn("border", F.lit(True)).unionByName(inside.drop("polygons").withColumn("border", F.lit(False)))


def containing_regions(points: DataFrame, shapes: DataFrame, size: float = CELL_DEG) -> DataFrame:
    """``points`` (with ``lon`` and ``lat``) once per region that contains them, with its ``feature_seq``.

    Points meet regions through the cell they lie in; only those in border cells are tested against the region's edges.
    """
    placed = points.withColumns({f"cell_{c}": F.floor(F.col(v) / size).cast("int") for c, v in (("x", "lon"), ("y", "lat"))})
    met = placed.join(region_cells(shapes, size), ["cell_x", "cell_y"]).drop("cell_x", "cell_y")
    edges = region_shapes(shapes).select("feature_seq", "polygons", F.lit(True).alias("border"))
    inside = F.when(F.col("border"), _contains(F.col("polygons"), F.col("lon"), F.col("lat"))).otherwise(True)
    # The region table is fixed and small: broadcasting it is bounded.
    return met.join(F.broadcast(edges), ["feature_seq", "border"], "left").filter(inside).drop("polygons", "border")


def assign_region(stations: DataFrame, shapes: DataFrame) -> DataFrame:
    """Region per station: named province if it contains the point, else first containing, else by name."""
    regions = region_bounds(shapes).select("feature_seq", "name", "short_name")
    pts = station_points(stations)
    cand = containing_regions(pts, shapes).join(F.broadcast(regions), "feature_seq")
    named_match = (F.col("province") == F.col("name")) | (F.col("province") == F.col("short_name"))
    hits = cand.groupBy("station_id").agg(
        F.min(F.when(named_match, F.col("feature_seq"))).alias("named_seq"),
        F.min("feature_seq").alias("first_seq"),
    )
    by_name = pts.join(F.broadcast(regions),
                       (F.col("province") == F.col("name")) | (F.col("province") == F.col("short_name"))).groupBy(
        "station_id").agg(F.min("feature_seq").alias("name_seq"))
    names = regions.select(F.col("feature_seq").alias("_seq"), F.col("name").alias("region_name"))
    t = pts.select("station_id").join(hits, "station_id", "left").join(by_name, "station_id", "left")
    seq = F.coalesce("named_seq", "first_seq", "name_seq")
    method = (F.when(F.col("named_seq").isNotNull(), "named").when(F.col("first_seq").isNotNull(), "contains")
              .when(F.col("name_seq").isNotNull(), "name_only").otherwise("none"))
    t = t.select("station_id", seq.alias("_seq"), method.alias("method"))
    return t.join(F.broadcast(names), "_seq", "left").select("station_id", "region_name", "method")


def region_station_counts(stations: DataFrame, piles: DataFrame, shapes: DataFrame) -> DataFrame:
    """Stations, stations needing attention and unlocated stations per region (plus a NULL row)."""
    assigned = assign_region(stations, shapes)
    attention = piles.filter(F.col("status").isin("fault", "offline")).select("station_id").distinct().withColumn(
        "_att", F.lit(1))
    pts = station_points(stations).select("station_id", "lon")
    t = assigned.join(attention, "station_id", "left").join(pts, "station_id")
    unlocated = F.col("lon").isNull() | F.col("method").isin("name_only", "none")
    agg = t.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("stations"), F.count(F.col("_att")).alias("attention"),
        F.count_if(unlocated).alias("unlocated"),
    )
    spine = region_bounds(shapes).select(F.col("name").alias("region_name")).distinct().unionByName(
        stations.sparkSession.createDataFrame([(None,)], "region_name string"))
    return spine.join(agg, spine["region_name"].eqNullSafe(agg["region_name"]), "left").select(
        spine["region_name"],
        *[F.coalesce(agg[c], F.lit(0)).cast("bigint").alias(c) for c in ("stations", "attention", "unlocated")],
    )


def region_demand(stations: DataFrame, piles: DataFrame, sessions: DataFrame, sites: DataFrame, anchors: DataFrame,
                  site_sessions: DataFrame, shapes: DataFrame) -> DataFrame:
    """Stations, piles and energy of the operator beside sites, chargers and energy of the public data, per region.

    ``sessions`` are the charging sessions of the cleaned order detail, ``sites`` the valid site registrations and
    ``site_sessions`` their clean sessions.  What lies in no region counts in the row without a name.
    """
    regions = region_bounds(shapes).select("feature_seq", F.col("name").alias("region_name"))
    count = lambda df, name: df.groupBy("station_id").agg(F.count(F.lit(1)).alias(name))
    sums = lambda df, name: df.groupBy("station_id").agg(F.sum("kwh").alias(name))
    own = assign_region(stations, shapes).join(count(piles, "piles"), "station_id", "left").join(sums(sessions, "order_kwh"), "station_id", "left")
    own = own.groupBy("region_name").agg(F.count(F.lit(1)).alias("stations"), F.sum("piles").alias("piles"), F.sum("order_kwh").alias("order_kwh"))
    places = site_anchors(sites, anchors).select("station_id", F.col("anchor_longitude").alias("lon"), F.col("anchor_latitude").alias("lat"))
    first = containing_regions(places, shapes).groupBy("station_id").agg(F.min("feature_seq").alias("feature_seq"))
    public = sites.select("station_id", "capacity").join(first, "station_id", "left").join(F.broadcast(regions), "feature_seq", "left")
    public = public.join(sums(site_sessions, "session_kwh"), "station_id", "left").groupBy("region_name").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("capacity").alias("chargers"), F.sum("session_kwh").alias("session_kwh"))
    named = regions.select("region_name").unionByName(stations.sparkSession.createDataFrame([(None,)], "region_name string"))
    figures = {"stations": "bigint", "piles": "bigint", "order_kwh": "decimal(18,3)", "sites": "bigint", "chargers": "bigint", "session_kwh": "double"}
    both = named.unionByName(own, allowMissingColumns=True).unionByName(public, allowMissingColumns=True)
    return both.groupBy("region_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in figures.items()])


# ---------------------------------------------------------------------------
# Distance


def nearby_stations(stations: DataFrame, piles: DataFrame, lon: float = 110.5, lat: float = 28.0,
                    max_km: float = 300.0, min_km: float = 0.0, city: str = "", text: str = "",
                    price_min: float | None = None, price_max: float | None = None,
                    need_idle: bool = False) -> DataFrame:
    """Stations around a point, nearest first, with city, text, distance, price and idle-pile filters."""
    s = stations.filter(valid_coordinates(F.col("latitude"), F.col("longitude")))
    km = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    s = s.withColumn("km", km).filter((F.col("km") >= min_km) & (F.col("km") <= max_km))
    if city and city.strip():
        s = s.filter(F.trim(F.col("city")) == city.strip())
    if text and text.strip():
        needle = F.lower(F.lit(text.strip()))
        s = s.filter(F.lower(F.col("name")).contains(needle) | F.lower(F.col("address")).contains(needle))
    if price_min is not None:
        s = s.filter(F.col("price_per_kwh") >= price_min)
    if price_max is not None:
        s = s.filter(F.col("price_per_kwh") <= price_max)
    idle = piles.filter(F.col("status") == "idle").groupBy("station_id").agg(F.count(F.lit(1)).alias("idle_piles"))
    t = s.select(F.col("id").alias("station_id"), "km").join(idle, "station_id", "left").fillna(0, ["idle_piles"])
    if need_idle:
        t = t.filter(F.col("idle_piles") > 0)
    ranked = with_position(t, [F.col("km").asc(), F.col("station_id").asc()])
    return ranked.select("pos", "station_id", "km", F.col("idle_piles").cast("bigint").alias("idle_piles"))


def _unit_xyz(lat: Column, lon: Column) -> list[Column]:
    p, lm = F.radians(lat), F.radians(lon)
    return [F.lit(EARTH_RADIUS_KM) * F.cos(p) * F.cos(lm), F.lit(EARTH_RADIUS_KM) * F.cos(p) * F.sin(lm),
            F.lit(EARTH_RADIUS_KM) * F.sin(p)]


def _cells(df: DataFrame, size: float) -> DataFrame:
    return df.select("*", *[F.floor(F.col(c) / size).cast("bigint").alias(f"c{c}") for c in ("x", "y", "z")])


def _neighbour_keys(df: DataFrame) -> DataFrame:
    off = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    return df.select(
        "*",
        F.explode(F.flatten(F.transform(off, lambda a: F.flatten(F.transform(off, lambda b: F.transform(
            off, lambda c: F.struct(a.alias("dx"), b.alias("dy"), c.alias("dz")))))))).alias("_o"),
    ).select("*", (F.col("cx") + F.col("_o.dx")).alias("nx"), (F.col("cy") + F.col("_o.dy")).alias("ny"),
             (F.col("cz") + F.col("_o.dz")).alias("nz")).drop("_o")


def nearest_neighbours(points: DataFrame, k: int, max_km: float, min_km: float = 0.001,
                       start_km: float = 2.0) -> DataFrame:
    """Exact k nearest others per point with min_km < km <= max_km (ties by id).

    ``points`` has (station_id, lat, lon).  At each level, a point whose k-th
    candidate is within the cell size is final, because every point within
    that arc lies in its 27 neighbouring cells; the rest repeat with cells
    twice as large, up to ``max_km``.
    """
    base = points.select("station_id", "lat", "lon", *[c.alias(n) for c, n in zip(_unit_xyz(F.col("lat"), F.col("lon")),
                                                                                 ("x", "y", "z"))])
    pending = base.select("station_id")
    found = None
    size = min(start_km, max_km)
    while True:
        last = size >= max_km
        grid = _cells(base, size)
        probes = _neighbour_keys(_cells(base.join(pending, "station_id", "left_semi"), size))
        others = grid.select(F.col("station_id").alias("nb"), F.col("lat").alias("nlat"), F.col("lon").alias("nlon"),
                             F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("cz").alias("nz"))
        pairs = probes.join(others, ["nx", "ny", "nz"]).filter(F.col("nb") != F.col("station_id"))
        pairs = pairs.select("station_id", "nb", haversine_km(F.col("lat"), F.col("lon"), F.col("nlat"),
                                                              F.col("nlon")).alias("km"))
        reach = max_km if last else size
        pairs = pairs.filter((F.col("km") > min_km) & (F.col("km") <= reach))
        w = Window.partitionBy("station_id").orderBy("km", "nb")
        top = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        counts = top.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
        done = counts.filter(F.col("n") >= k).select("station_id") if not last else pending
        chunk = top.join(done, "station_id", "left_semi").select("station_id", "nb", "km", "rank").checkpoint()
        found = chunk if found is None else found.unionByName(chunk)
        if last:
            break
        pending = pending.join(done, "station_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        size = min(size * 2, max_km)
    return found


def nearest_stations(points: DataFrame, k: int, max_km: float) -> DataFrame:
    """As ``nearest_neighbours``, but stations at one place are searched for once and never meet each other.

    A place is named by its smallest station id, so the k nearest places hold the k nearest stations, ties included.
    """
    named = points.groupBy("lat", "lon").agg(F.min("station_id").alias("place")).checkpoint()
    near = nearest_neighbours(named.select(F.col("place").alias("station_id"), "lat", "lon"), k, max_km).select(
        F.col("station_id").alias("from"), F.col("nb").alias("place"), "km")
    nth = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("station_id"))
    first = points.withColumn("nth", nth).filter(F.col("nth") <= k).join(named, ["lat", "lon"]).select("place", F.col("station_id").alias("nb"))
    rank = F.row_number().over(Window.partitionBy("from").orderBy("km", "nb"))
    top = near.join(first, "place").select("from", "nb", "km", rank.alias("rank")).filter(F.col("rank") <= k)
    placed = points.join(named, ["lat", "lon"]).select("station_id", F.col("place").alias("from"))
    return top.join(placed, "from").select("station_id", "nb", "km", "rank")


def proximity_edges(stations: DataFrame, max_km: float = 150.0, max_degree: int = 3) -> DataFrame:
    """Sparse undirected graph: proposals to the 2 x max_degree nearest, accepted greedily by length.

    The greedy pass runs in rounds: an edge is accepted once its rank among
    the remaining edges of both ends is within both ends' remaining capacity
    (the sequential greedy would accept it whatever comes before), and edges
    at full nodes are dropped.  The shortest remaining edge is always
    accepted, so every round makes progress.
    """
    pts = station_points(stations).filter(F.col("lat").isNotNull()).select("station_id", "lat", "lon")
    prop = nearest_stations(pts, 2 * max_degree, max_km)
    edges = prop.select(F.least("station_id", "nb").alias("src"), F.greatest("station_id", "nb").alias("dst"),
                        "km").distinct()
    remaining = edges.checkpoint()
    capacity = pts.select(F.col("station_id").alias("node"), F.lit(max_degree).alias("cap")).checkpoint()
    accepted = None
    order = [F.col("km"), F.col("src"), F.col("dst")]
    while not remaining.isEmpty():
        ends = remaining.select("src", "dst", "km", F.col("src").alias("node")).unionByName(
            remaining.select("src", "dst", "km", F.col("dst").alias("node")))
        ranked = ends.withColumn("r", F.row_number().over(Window.partitionBy("node").orderBy(*order))).join(
            capacity, "node")
        sure = ranked.withColumn("ok", F.col("r") <= F.col("cap")).groupBy("src", "dst", "km").agg(
            F.bool_and("ok").alias("ok"))
        take = sure.filter("ok").select("src", "dst", "km").checkpoint()
        accepted = take if accepted is None else accepted.unionByName(take)
        used = take.select(F.col("src").alias("node")).unionByName(take.select(F.col("dst").alias("node"))).groupBy(
            "node").agg(F.count(F.lit(1)).alias("used"))
        capacity = capacity.join(used, "node", "left").select(
            "node", (F.col("cap") - F.coalesce(F.col("used"), F.lit(0))).alias("cap")).checkpoint()
        full = capacity.filter(F.col("cap") <= 0).select("node")
        remaining = remaining.join(take, ["src", "dst"], "left_anti").join(
            full.withColumnRenamed("node", "src"), "src", "left_anti").join(
            full.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst", "km").checkpoint()
    if accepted is None:
        return edges.limit(0)
    return accepted.select("src", "dst", "km")


# ---------------------------------------------------------------------------
# Display coordinates

#: A display point lies this far from its anchor, in degrees of latitude.
NEAREST_DEG, FARTHEST_DEG = 0.0015, 0.007


def station_anchors(stations: DataFrame) -> DataFrame:
    """Each station with the mean valid coordinate of its trimmed province, city and district."""
    place = [F.coalesce(F.trim(c), F.lit("")).alias(f"_{c}") for c in ("province", "city", "district")]
    named = stations.select(F.lit("station").alias("source"), F.col("id").cast("string").alias("station_id"), "name", "latitude", "longitude", *place)
    usable = named.filter("latitude between -90 and 90 and longitude between -180 and 180 and not (latitude = 0 and longitude = 0)")
    keys = ["_province", "_city", "_district"]
    means = usable.groupBy(*keys).agg(F.avg("latitude").alias("anchor_latitude"), F.avg("longitude").alias("anchor_longitude"))
    return named.join(means, keys, "left").select("source", "station_id", "name", "anchor_latitude", "anchor_longitude")


def site_anchors(sites: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each charging site with the surveyed point of its address (the latest survey counts)."""
    latest = anchors.groupBy(F.trim("address").alias("_address")).agg(F.max_by(F.struct("latitude", "longitude"), "anchor_id").alias("at"))
    return sites.join(latest, F.trim(sites["address"]) == F.col("_address"), "left").select(
        F.lit("site").alias("source"), F.col("station_id").cast("string").alias("station_id"), F.col("address").alias("name"),
        F.col("at.latitude").alias("anchor_latitude"), F.col("at.longitude").alias("anchor_longitude"))


def display_coordinates(places: DataFrame) -> DataFrame:
    """A stable point in the ring around each anchor, so that places with one anchor do not cover each other.

    Two hashes of the place pick a bearing and a share of the ring's area; nothing else moves the point.
    """
    def share(use: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(use), "source", "station_id", "name"), F.lit(1_000_003)) / 1_000_003.0

    inner, outer = (NEAREST_DEG * 1.01) ** 2, (FARTHEST_DEG * 0.99) ** 2
    reach, bearing = F.sqrt(inner + share("reach") * (outer - inner)), F.radians(share("bearing") * 360)
    north, east = reach * F.cos(bearing), reach * F.sin(bearing) / F.cos(F.radians("anchor_latitude"))
    return places.select("source", "station_id", "anchor_latitude", "anchor_longitude",
                         F.round(F.col("anchor_latitude") + north, 6).alias("latitude"),
                         F.round(F.col("anchor_longitude") + east, 6).alias("longitude"))
