"""The route-cell expression against a direct per-ride walk of the same rule."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ridelake.functions import geo


def walk(x1, y1, x2, y2):
    if x1 <= x2:
        xw, yw, xe, ye = x1, y1, x2, y2
    else:
        xw, yw, xe, ye = x2, y2, x1, y1
    dx, dy = xe - xw, abs(ye - yw)
    s = (ye > yw) - (ye < yw)
    m = dy / (dx + 1e-8)

    def t(i):
        return (i + 0.5) * m - 0.5

    cells = []
    for i in range(dx + 1):
        enter = 0 if i == 0 else math.ceil(t(i - 1) + 0.05)
        leave = dy if i == dx else max(enter, math.floor(t(i) - 0.05) + 1)
        for k in range(enter, leave + 1):
            cell = xw + i + 250 * (yw + s * k)
            if cell not in cells:
                cells.append(cell)
    return cells


def test_route_cells_match_walk(spark):
    cases = []
    for dx in range(0, 25):
        for dy in range(-24, 25):
            cases.append((10, 30, 10 + dx, 30 + dy))
            cases.append((10 + dx, 30 + dy, 10, 30))
    df = spark.createDataFrame(cases, "x1 int, y1 int, x2 int, y2 int")
    got = df.select("x1", "y1", "x2", "y2", geo.route_cells("x1", "y1", "x2", "y2").alias("c")).collect()
    for r in got:
        want = walk(r["x1"], r["y1"], r["x2"], r["y2"])
        assert sorted(r["c"]) == sorted(want), (r["x1"], r["y1"], r["x2"], r["y2"])
        assert r["x1"] + 250 * r["y1"] in r["c"] and r["x2"] + 250 * r["y2"] in r["c"]


def test_route_cells_hand_cases(spark):
    df = spark.createDataFrame([(0, 0, 0, 0), (0, 0, 2, 0), (0, 0, 0, 2), (0, 1, 1, 0)],
                               "x1 int, y1 int, x2 int, y2 int")
    got = [sorted(r[0]) for r in df.select(geo.route_cells("x1", "y1", "x2", "y2")).collect()]
    assert got == [[0], [0, 1, 2], [0, 250, 500], [1, 250]]


def test_route_cells_form_connected_paths(spark):
    df = spark.range(400).select(
        F.pmod(F.col("id") * 37, F.lit(250)).cast("int").alias("x1"),
        F.pmod(F.col("id") * 11, F.lit(400)).cast("int").alias("y1"),
        F.pmod(F.col("id") * 91, F.lit(250)).cast("int").alias("x2"),
        F.pmod(F.col("id") * 53, F.lit(400)).cast("int").alias("y2"))
    for r in df.select(geo.route_cells("x1", "y1", "x2", "y2").alias("c")).collect():
        cells = {(c % 250, c // 250) for c in r["c"]}
        start = next(iter(cells))
        seen, todo = {start}, [start]
        while todo:
            x, y = todo.pop()
            for nx in (x - 1, x, x + 1):
                for ny in (y - 1, y, y + 1):
                    if (nx, ny) in cells and (nx, ny) not in seen:
                        seen.add((nx, ny))
                        todo.append((nx, ny))
        assert seen == cells


def test_exploded_cells_equal_the_walk(spark):
    cases = [(10, 30, 10 + dx, 30 + dy) for dx in range(0, 20) for dy in range(-19, 20)]
    cases += [(x2, y2, x1, y1) for x1, y1, x2, y2 in cases]
    df = spark.createDataFrame([(n, *c) for n, c in enumerate(cases)], "n int, x1 int, y1 int, x2 int, y2 int")
    got = {}
    for r in geo.explode_route_cells(df, "x1", "y1", "x2", "y2", keep=["n"]).collect():
        got.setdefault(r["n"], []).append(r["cell_id"])
    for n, c in enumerate(cases):
        assert sorted(got[n]) == sorted(walk(*c)), c
        assert len(got[n]) == len(set(got[n]))


def test_route_traffic_counts_rides_per_cell(spark, sf0001):
    from ridelake.plans import rides
    from ridelake.plans.inputs import ride_events
    ev = ride_events(spark, sf0001)
    ends = rides.inside_city(rides.ends(ev)).select(
        geo.grid_x("startLon").alias("a"), geo.grid_y("startLat").alias("b"),
        geo.grid_x("endLon").alias("c"), geo.grid_y("endLat").alias("d")).collect()
    want = {}
    for r in ends:
        for cell in walk(int(r["a"]), int(r["b"]), int(r["c"]), int(r["d"])):
            want[cell] = want.get(cell, 0) + 1
    got = {r["cell_id"]: r["rides"] for r in rides.route_traffic(ev).collect()}
    assert got == want
