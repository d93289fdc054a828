"""The grid and distance formulas as SQL text, for the SQL statements that state job results.

The text is portable between Spark SQL and DuckDB: literals are cast to DOUBLE, floors are
taken before any cast to an integer, and squares are written as products.
"""

from __future__ import annotations


def d(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def in_box(lon: str, lat: str) -> str:
    return (
        f"coalesce({d(lon)} BETWEEN -74.05 AND -73.7 AND {d(lat)} BETWEEN 40.5 AND 41.0"
        f" AND NOT isnan({lon}) AND NOT isnan({lat}), false)"
    )


def trip_in_box() -> str:
    return f"({in_box('start_lon', 'start_lat')} AND {in_box('end_lon', 'end_lat')})"


def grid_x(lon: str) -> str:
    return f"floor(({d('74.05')} - abs({d(lon)})) / {d('0.0014')})"


def grid_y(lat: str) -> str:
    return f"floor(({d('41.0')} - {d(lat)}) / {d('0.00125')})"


def cell(lon: str, lat: str) -> str:
    return (
        f"CASE WHEN {lon} IS NULL OR {lat} IS NULL OR isnan({lon}) OR isnan({lat}) THEN NULL "
        f"ELSE CAST({grid_x(lon)} + 250 * {grid_y(lat)} AS INTEGER) END"
    )


def centre_lon(c: str) -> str:
    return f"CAST(-({d('74.05')} - ({c} % 250) * {d('0.0014')} - {d('0.0007')}) AS FLOAT)"


def centre_lat(c: str) -> str:
    return f"CAST({d('41.0')} - CAST(({c} - {c} % 250) / 250 AS BIGINT) * {d('0.00125')} - {d('0.000625')} AS FLOAT)"


def km(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    dlat = f"CAST(({lat1} - {lat2}) AS DOUBLE)"
    dlon = f"(CAST(({lon1} - {lon2}) AS DOUBLE) * cos({d(lat2)}))"
    return f"(110.25 * sqrt({dlat} * {dlat} + {dlon} * {dlon}))"


def direction(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    dlat = f"CAST(({lat1} - {lat2}) AS DOUBLE)"
    dlon = f"(CAST(({lon1} - {lon2}) AS DOUBLE) * cos({d(lat2)}))"
    return f"(CAST(trunc(degrees(atan2({dlat}, {dlon}))) AS INTEGER) + 179)"


def sector(dir_sql: str) -> str:
    return f"CAST((({dir_sql}) - ({dir_sql}) % 45) / 45 AS INTEGER)"


EVENT_TIME = "CASE WHEN is_start THEN start_time ELSE end_time END"
EVENT_LON = "CASE WHEN is_start THEN start_lon ELSE end_lon END"
EVENT_LAT = "CASE WHEN is_start THEN start_lat ELSE end_lat END"


def seen_before(table: str, event: str, arrival: str = "arrival_time") -> str:
    """Rows of ``table`` with ``seen``: the largest ``event`` among strictly earlier arrivals."""
    return (
        f"SELECT t.*, max({event}) OVER (ORDER BY epoch_us({arrival}) "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM {table} t"
    )
