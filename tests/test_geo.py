"""Containment with holes and edges; exact neighbour graph against brute force."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from voltwell.operators import geo

# Made-up shapes: a square province with a square hole filled by a municipality.
OUTER = [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]
HOLE = [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]]


def _shapes(spark):
    feats = [
        {"type": "Feature", "properties": {"name": "甲省", "adcode": "100"}, "geometry": {"type": "Polygon", "coordinates": [OUTER, HOLE]}},
        {"type": "Feature", "properties": {"name": "乙市"}, "geometry": {"type": "Polygon", "coordinates": [HOLE]}},
        {"type": "Feature", "properties": {"name": ""}, "geometry": {"type": "Polygon", "coordinates": [OUTER]}},
        {"type": "Feature", "properties": {"name": "点"}, "geometry": {"type": "Point", "coordinates": [1, 1]}},
        {"type": "Feature", "properties": {}, "geometry": None},
    ]
    return spark.createDataFrame([(i + 1, json.dumps(f, ensure_ascii=False)) for i, f in enumerate(feats)],
                                 "feature_seq long, feature_json string")


def _stations(spark, rows):
    return spark.createDataFrame(rows, "id long, province string, latitude double, longitude double")


def test_region_bounds(spark):
    rows = {r.feature_seq: r for r in geo.region_bounds(_shapes(spark)).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].region_id == "100" and rows[1].short_name == "甲" and rows[2].region_id == "乙市"
    assert (rows[2].center_lon, rows[2].center_lat) == (5.0, 5.0)


def test_assign_region_holes_edges_and_names(spark):
    st = _stations(spark, [(1, "甲省", 2.0, 2.0), (2, "甲", 5.0, 5.0), (3, "乙市", 5.0, 5.0), (4, "甲省", 4.0, 5.0),
                           (5, "甲省", 50.0, 50.0), (6, "丙省", 50.0, 50.0), (7, "甲省", 0.0, 10.0),
                           (8, "甲省", 95.0, 5.0)])
    got = {r.station_id: (r.region_name, r.method) for r in geo.assign_region(st, _shapes(spark)).collect()}
    assert got[1] == ("甲省", "named")
    assert got[2] == ("乙市", "contains")
    assert got[3] == ("乙市", "named")
    assert got[4] == ("乙市", "contains")  # on the hole's edge: inside the hole, so outside the province
    assert got[5] == ("甲省", "name_only") and got[6] == (None, "none")
    assert got[7] == ("甲省", "named")  # a corner of the outer ring counts as inside
    assert got[8] == ("甲省", "name_only")  # out-of-range latitude counts as missing


def _hav(a1, o1, a2, o2):
    p1, p2 = math.radians(a1), math.radians(a2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(a)))


def test_proximity_graph_equals_sequential_greedy(spark):
    rnd = random.Random(3)
    pts = [(i, rnd.uniform(29, 31), rnd.uniform(110, 112.5)) for i in range(1, 121)]
    pts += [(i, 30.0, 111.0) for i in range(200, 212)]  # stations at one place: distance 0 is never an edge
    pts += [(i, 30.01, 111.01) for i in (0, 220, 221)]
    prop = set()
    for i, a, o in pts:
        near = sorted((( _hav(a, o, b, p), j) for j, b, p in pts if j != i))
        near = [t for t in near if 0.001 < t[0] <= 150][:6]
        prop |= {(min(i, j), max(i, j), d) for d, j in near}
    deg, want = {}, []
    for s, d, km in sorted(prop, key=lambda t: (t[2], t[0], t[1])):
        if deg.get(s, 0) < 3 and deg.get(d, 0) < 3:
            want.append((s, d))
            deg[s] = deg.get(s, 0) + 1
            deg[d] = deg.get(d, 0) + 1
    st = spark.createDataFrame([(i, "", a, o) for i, a, o in pts], "id long, province string, latitude double, longitude double")
    got = sorted((r.src, r.dst) for r in geo.proximity_edges(st).collect())
    assert got == sorted(want)


def test_nearby_orders_by_distance_then_id(spark):
    st = spark.createDataFrame([(1, "甲", "x", "A", 28.0, 110.6, 1.0), (2, "乙", "y", "A", 28.0, 110.4, 1.0),
                                (3, "丙", "z", "B", 40.0, 110.5, 1.0), (4, "丁", "w", "A", 95.0, 110.5, 1.0)],
                               "id long, name string, address string, city string, latitude double, longitude double, "
                               "price_per_kwh double")
    piles = spark.createDataFrame([(1, "idle"), (1, "fault")], "station_id long, status string")
    got = [(r.pos, r.station_id, r.idle_piles) for r in geo.nearby_stations(st, piles).orderBy("pos").collect()]
    assert got == [(1, 1, 1), (2, 2, 0)]
    assert [r.station_id for r in geo.nearby_stations(st, piles, need_idle=True).collect()] == [1]


def test_cells_agree_with_the_edges_of_random_shapes(spark):
    rnd = random.Random(6)
    star = lambda x, y: [[x + r * math.cos(a), y + r * math.sin(a)] for a, r in ((k * math.pi / 6, rnd.uniform(0.3, 3)) for k in range(12))]
    shapes = [[star(rnd.uniform(-4, 4), rnd.uniform(-4, 4)), star(0, 0)] for _ in range(4)] + [[OUTER, HOLE]]
    feats = [{"properties": {"name": str(i)}, "geometry": {"type": "Polygon", "coordinates": s}} for i, s in enumerate(shapes)]
    shapes_df = spark.createDataFrame([(i, json.dumps(f)) for i, f in enumerate(feats)], "feature_seq long, feature_json string")
    points = [(i, rnd.uniform(-7, 11), rnd.uniform(-7, 11)) for i in range(3000)] + [(5000 + i, *rnd.choice(rnd.choice(s))) for i in range(60) for s in shapes[4:]]
    points += [(6000 + i, i / 4, 4.0) for i in range(-5, 45)] + [(7000, None, None)]
    df = spark.createDataFrame([(i, x if x is None else float(x), y if y is None else float(y)) for i, x, y in points], "id long, lon double, lat double")
    got = {(r["id"], r["feature_seq"]) for r in geo.containing_regions(df, shapes_df, 0.4).collect()}
    plain = df.crossJoin(geo.region_shapes(shapes_df)).filter(geo._contains(F.col("polygons"), F.col("lon"), F.col("lat")))
    assert got == {(r["id"], r["feature_seq"]) for r in plain.collect()} and len(got) > 500
    assert {r["border"] for r in geo.region_cells(shapes_df, 0.4).collect()} == {True, False}


def test_region_demand_counts_everything_once(spark):
    st = _stations(spark, [(1, "甲省", 2.0, 2.0), (2, "", 5.0, 5.0), (3, "", 50.0, 50.0)])
    piles = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "id long, station_id long")
    charged = spark.createDataFrame([(1, 1.5), (1, 2.0), (3, 4.0)], "station_id long, kwh double").selectExpr("station_id", "cast(kwh as decimal(18,3)) kwh")
    sites = spark.createDataFrame([("a", " Hub ", 3), ("b", "Hub", 1), ("c", "Lost", 7)], "station_id string, address string, capacity int")
    anchors = spark.createDataFrame([(1, "Hub", 50.0, 50.0), (2, "Hub", 5.0, 5.0)], "anchor_id long, address string, latitude double, longitude double")
    public = spark.createDataFrame([("a", 0.5), ("c", 8.0)], "station_id string, kwh double")
    got = {r[0]: tuple(map(float, r[1:])) for r in geo.region_demand(st, piles, charged, sites, anchors, public, _shapes(spark)).collect()}
    assert got == {"甲省": (1, 2, 3.5, 0, 0, 0), "乙市": (1, 0, 0, 2, 4, 0.5), None: (1, 1, 4, 1, 7, 8)}
