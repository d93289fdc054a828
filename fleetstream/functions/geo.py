"""The city grid and the straight-line geometry used across the jobs.

Coordinates stay FLOAT. Differences of two coordinates are taken in FLOAT and widened to
DOUBLE for the rest of the arithmetic, which keeps results equal to the original float code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City box (degrees, bounds inclusive): west, east, south and north edges.
LON_WEST, LON_EAST = -74.05, -73.7
LAT_SOUTH, LAT_NORTH = 40.5, 41.0
# Grid cells: width and height in degrees, and cells per row of the 250 x 400 grid,
# numbered row by row from the north-west corner.
CELL_LON_STEP, CELL_LAT_STEP = 0.0014, 0.00125
CELLS_PER_ROW = 250
GRID_WEST_ABS, GRID_NORTH = 74.05, 41.0
# Kilometres per degree in the flat distance formula.
KM_PER_DEGREE = 110.25


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bad(*cols) -> Column:
    """True when any coordinate is null or NaN."""
    out = F.lit(False)
    for c in cols:
        c = _c(c)
        out = out | c.isNull() | F.isnan(c)
    return out


def in_box(lon, lat) -> Column:
    """Inclusive city-box test on the widened values; null and NaN are outside."""
    lon, lat = _c(lon).cast("double"), _c(lat).cast("double")
    inside = lon.between(LON_WEST, LON_EAST) & lat.between(LAT_SOUTH, LAT_NORTH)
    return F.when(_bad(lon, lat), F.lit(False)).otherwise(inside)


def grid_x(lon) -> Column:
    return F.floor((F.lit(GRID_WEST_ABS) - F.abs(_c(lon).cast("double"))) / F.lit(CELL_LON_STEP))


def grid_y(lat) -> Column:
    return F.floor((F.lit(GRID_NORTH) - _c(lat).cast("double")) / F.lit(CELL_LAT_STEP))


def cell_id(lon, lat) -> Column:
    """Grid cell of a position, without range check; null for a null or NaN coordinate."""
    cell = (grid_x(lon) + F.lit(CELLS_PER_ROW) * grid_y(lat)).cast("int")
    return F.when(~_bad(lon, lat), cell)


def _div_toward_zero(c: Column, d: int) -> Column:
    return ((c - c % F.lit(d)) / F.lit(d)).cast("long")


def cell_centre_lon(cell) -> Column:
    cell = _c(cell)
    col = cell % F.lit(CELLS_PER_ROW)
    return (-(F.lit(GRID_WEST_ABS) - col * F.lit(CELL_LON_STEP) - F.lit(CELL_LON_STEP / 2))).cast("float")


def cell_centre_lat(cell) -> Column:
    row = _div_toward_zero(_c(cell), CELLS_PER_ROW)
    return (F.lit(GRID_NORTH) - row * F.lit(CELL_LAT_STEP) - F.lit(CELL_LAT_STEP / 2)).cast("float")


def _lat_factor(lat2, radians: bool) -> Column:
    lat2 = _c(lat2).cast("double")
    return F.cos(F.radians(lat2)) if radians else F.cos(lat2)


def distance_km(lon1, lat1, lon2, lat2, radians: bool = False) -> Column:
    """Flat distance from point 1 to point 2; the longitude scale uses point 2's latitude.

    By default ``cos`` receives the latitude in degrees as if it were radians, as every
    distance in the original jobs does; ``radians=True`` converts it first.
    """
    dlat = (_c(lat1) - _c(lat2)).cast("double")
    dlon = (_c(lon1) - _c(lon2)).cast("double") * _lat_factor(lat2, radians)
    km = F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)
    return F.when(~_bad(lon1, lat1, lon2, lat2), km)


def direction(lon1, lat1, lon2, lat2, radians: bool = False) -> Column:
    """Heading from point 2 to point 1 in whole degrees, shifted to 0..359 (-1 at exactly -180)."""
    dlat = (_c(lat1) - _c(lat2)).cast("double")
    dlon = (_c(lon1) - _c(lon2)).cast("double") * _lat_factor(lat2, radians)
    deg = F.degrees(F.atan2(dlat, dlon))
    return F.when(~_bad(lon1, lat1, lon2, lat2), (deg.cast("int") + F.lit(179)))


def sector(direction_col) -> Column:
    """One of eight 45-degree sectors of a direction, by division toward zero."""
    return _div_toward_zero(_c(direction_col), 45).cast("int")


def event_lon() -> Column:
    """Longitude of a ride event: pickup for START, drop-off for END."""
    return F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))


def event_lat() -> Column:
    return F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))


def trip_in_box() -> Column:
    """Both the pickup and the drop-off of a ride event lie in the city box."""
    return in_box("start_lon", "start_lat") & in_box("end_lon", "end_lat")
