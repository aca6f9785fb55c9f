"""The flight record: names, order and Spark types of the on-time export layout."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 columns of a flight record, in export order, with their Spark types.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("FL_DATE", T.DateType()),
    ("OP_CARRIER", T.StringType()),
    ("OP_CARRIER_FL_NUM", T.IntegerType()),
    ("ORIGIN", T.StringType()),
    ("DEST", T.StringType()),
    ("CRS_DEP_TIME", T.IntegerType()),
    ("DEP_TIME", T.DoubleType()),
    ("DEP_DELAY", T.DoubleType()),
    ("TAXI_OUT", T.DoubleType()),
    ("WHEELS_OFF", T.DoubleType()),
    ("WHEELS_ON", T.DoubleType()),
    ("TAXI_IN", T.DoubleType()),
    ("CRS_ARR_TIME", T.IntegerType()),
    ("ARR_TIME", T.DoubleType()),
    ("ARR_DELAY", T.DoubleType()),
    ("CANCELLED", T.DoubleType()),
    ("CANCELLATION_CODE", T.StringType()),
    ("DIVERTED", T.DoubleType()),
    ("CRS_ELAPSED_TIME", T.DoubleType()),
    ("ACTUAL_ELAPSED_TIME", T.DoubleType()),
    ("AIR_TIME", T.DoubleType()),
    ("DISTANCE", T.DoubleType()),
    ("CARRIER_DELAY", T.DoubleType()),
    ("WEATHER_DELAY", T.DoubleType()),
    ("NAS_DELAY", T.DoubleType()),
    ("SECURITY_DELAY", T.DoubleType()),
    ("LATE_AIRCRAFT_DELAY", T.DoubleType()),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_TYPES: dict[str, T.DataType] = dict(FLIGHT_FIELDS)
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# A flight is identified by these columns; re-issued export records replace earlier ones.
FLIGHT_KEY: list[str] = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME"]

# Export files end every line with a comma, so readers see a 28th, unnamed, empty field.
UNNAMED_FIELD = "Unnamed"
EXPORT_HEADER = ",".join(FLIGHT_COLUMNS) + ","

# Delay-cause columns, minutes; set only when ARR_DELAY >= 15.
CAUSE_COLUMNS: list[str] = [
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
]

DOUBLE_COLUMNS: list[str] = [n for n, t in FLIGHT_FIELDS if isinstance(t, T.DoubleType)]
NUMERIC_COLUMNS: list[str] = [
    n for n, t in FLIGHT_FIELDS if isinstance(t, (T.DoubleType, T.IntegerType))
]
STRING_COLUMNS: list[str] = [n for n, t in FLIGHT_FIELDS if isinstance(t, T.StringType)]
