"""Geometry on the city box and its 250 x 400 grid, as column expressions.

Coordinates are widened exactly from float to double before any test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.timecols import col_

# City bounding box (degrees) and grid geometry: 250 columns of 0.0014 deg
# longitude and 400 rows of 0.00125 deg latitude, numbered from the
# north-west corner.
WEST, EAST = -74.05, -73.7
SOUTH, NORTH = 40.5, 41.0
CELL_LON, CELL_LAT = 0.0014, 0.00125
GRID_COLUMNS, GRID_ROWS = 250, 400
# Kilometres per degree used by the flat-earth distance.
KM_PER_DEGREE = 110.25


def dbl(c) -> Column:
    return col_(c).cast("double")


def in_box(lon, lat) -> Column:
    """Inclusive box test on coordinates widened to double.

    Spark orders NaN above every number, so a NaN coordinate fails the
    upper bound; a null gives null, which a filter drops. Plain range
    comparisons let Spark push the test down to the Parquet scan.
    """
    lon, lat = dbl(lon), dbl(lat)
    return lon.between(WEST, EAST) & lat.between(SOUTH, NORTH)


def grid_x(lon) -> Column:
    return F.least(F.floor((dbl(lon) - F.lit(WEST)) / F.lit(CELL_LON)), F.lit(GRID_COLUMNS - 1))


def grid_y(lat) -> Column:
    return F.least(F.floor((F.lit(NORTH) - dbl(lat)) / F.lit(CELL_LAT)), F.lit(GRID_ROWS - 1))


def cell_id(lon, lat) -> Column:
    """Grid cell of a point inside the box, x + 250 * y; null outside it."""
    return F.when(F.coalesce(in_box(lon, lat), F.lit(False)),
                  (grid_x(lon) + F.lit(GRID_COLUMNS) * grid_y(lat)).cast("int"))


def cell_center_lon(cell) -> Column:
    return F.lit(WEST) + (F.pmod(col_(cell), F.lit(GRID_COLUMNS)) + F.lit(0.5)) * F.lit(CELL_LON)


def cell_center_lat(cell) -> Column:
    return F.lit(NORTH) - (F.floor(col_(cell) / F.lit(GRID_COLUMNS)) + F.lit(0.5)) * F.lit(CELL_LAT)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def flat_distance_km(lon1, lat1, lon2, lat2, compat: bool = False) -> Column:
    """Flat-earth km between two points, scaling longitude by cos(lat2).

    ``compat`` passes the latitude number straight to the cosine as radians,
    as the original formula did. Null when any coordinate is NaN.
    """
    lon1, lat1, lon2, lat2 = dbl(lon1), dbl(lat1), dbl(lon2), dbl(lat2)
    scale = F.cos(lat2) if compat else F.cos(F.radians(lat2))
    dist = F.lit(KM_PER_DEGREE) * F.sqrt((lat2 - lat1) ** 2 + ((lon2 - lon1) * scale) ** 2)
    return _nan_to_null(dist)


def heading_degrees(lon1, lat1, lon2, lat2) -> Column:
    """Compass heading in whole degrees, 0 east and 90 south, in [0, 360)."""
    lon1, lat1, lon2, lat2 = dbl(lon1), dbl(lat1), dbl(lon2), dbl(lat2)
    angle = F.degrees(F.atan2(-(lat2 - lat1), (lon2 - lon1) * F.cos(F.radians(lat1))))
    angle = F.pmod(angle, F.lit(360.0))
    return F.pmod(F.floor(angle + F.lit(1e-9)), F.lit(360)).cast("int")


def heading_degrees_compat(lon1, lat1, lon2, lat2) -> Column:
    """The original heading: cos takes latitude as radians, truncate, then add 179."""
    lon1, lat1, lon2, lat2 = dbl(lon1), dbl(lat1), dbl(lon2), dbl(lat2)
    angle = F.degrees(F.atan2(lat2 - lat1, (lon2 - lon1) * F.cos(lat1)))
    return (F.when(angle >= 0, F.floor(angle)).otherwise(F.ceil(angle)) + F.lit(179)).cast("int")


def _route_frame(x1, y1, x2, y2):
    """West end, column span, row span, row direction and slope of a route."""
    x1, y1, x2, y2 = (col_(c).cast("int") for c in (x1, y1, x2, y2))
    west_first = x1 <= x2
    xw = F.when(west_first, x1).otherwise(x2)
    yw = F.when(west_first, y1).otherwise(y2)
    xe = F.when(west_first, x2).otherwise(x1)
    ye = F.when(west_first, y2).otherwise(y1)
    return xw, yw, xe - xw, F.abs(ye - yw), F.signum(ye - yw).cast("int")


def _row_span(i: Column, dx: Column, dy: Column) -> tuple[Column, Column]:
    """Row offsets enter(i)..leave(i) covered in column offset i of the walk."""
    m = dy / (dx + F.lit(1e-8))

    def t(j):
        return (j + F.lit(0.5)) * m - F.lit(0.5)

    def enter(j):
        return F.when(j == 0, F.lit(0)).otherwise(F.ceil(t(j - 1) + F.lit(0.05)).cast("int"))

    leave = F.when(i == dx, dy).otherwise(
        F.greatest(enter(i), (F.floor(t(i) - F.lit(0.05)) + 1).cast("int")))
    return enter(i), leave


def route_cells(x1, y1, x2, y2) -> Column:
    """Cells a straight line between grid cells (x1, y1) and (x2, y2) crosses, as an array.

    The line is walked column by column from its western end: column offset
    i covers row offsets enter(i)..leave(i) toward the other end, with
    t(i) = (i + 0.5) * m - 0.5 and m = dy / (dx + 1e-8).
    """
    xw, yw, dx, dy, sign = _route_frame(x1, y1, x2, y2)

    def column_cells(i):
        enter, leave = _row_span(i, dx, dy)
        return F.transform(F.sequence(enter, leave),
                           lambda k: xw + i + F.lit(GRID_COLUMNS) * (yw + sign * k))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), dx), column_cells)))


def explode_route_cells(df, x1, y1, x2, y2, keep: list[str] | None = None):
    """One row per (route, crossed cell): the walk of ``route_cells`` as two explodes.

    Columns of the walk are exploded first, then the rows each column
    covers; both steps are plain expressions, so they run as generated code.
    A route yields each of its cells once.
    """
    keep = keep or []
    xw, yw, dx, dy, sign = _route_frame(x1, y1, x2, y2)
    cols = df.select(*keep, xw.alias("_xw"), yw.alias("_yw"), dx.alias("_dx"), dy.alias("_dy"),
                     sign.alias("_s"), F.explode(F.sequence(F.lit(0), dx)).alias("_i"))
    enter, leave = _row_span(F.col("_i"), F.col("_dx"), F.col("_dy"))
    rows = cols.select(*keep, "_xw", "_yw", "_s", "_i", F.explode(F.sequence(enter, leave)).alias("_k"))
    cell = F.col("_xw") + F.col("_i") + F.lit(GRID_COLUMNS) * (F.col("_yw") + F.col("_s") * F.col("_k"))
    return rows.select(*keep, cell.cast("int").alias("cell_id"))
