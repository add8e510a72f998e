"""Explicit schemas of every feed, message, lake and dimension the package handles."""

from pyspark.sql import types as T

# A running-bus message: line sign, line number and vehicles on the line.
RUNNING_MESSAGE = T.StructType([
    T.StructField("c", T.StringType()),
    T.StructField("cl", T.IntegerType()),
    T.StructField("qv", T.IntegerType()),
])

POSITION_VEHICLE = T.StructType([
    T.StructField("p", T.StringType()),
    T.StructField("a", T.BooleanType()),
    T.StructField("ta", T.StringType()),
    T.StructField("py", T.DoubleType()),
    T.StructField("px", T.DoubleType()),
])

# Parked vehicles carry two extra fields that the feed always sends as null;
# they are declared as strings because a void type would drop values.
GARAGE_VEHICLE = T.StructType(POSITION_VEHICLE.fields + [
    T.StructField("sv", T.StringType()),
    T.StructField("is", T.StringType()),
])


def _line(vehicle: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("c", T.StringType()),
        T.StructField("cl", T.IntegerType()),
        T.StructField("sl", T.IntegerType()),
        T.StructField("lt0", T.StringType()),
        T.StructField("lt1", T.StringType()),
        T.StructField("qv", T.IntegerType()),
        T.StructField("vs", T.ArrayType(vehicle)),
    ])


POSITION_LINE = _line(POSITION_VEHICLE)
GARAGE_LINE = _line(GARAGE_VEHICLE)

# A position response: feed time and the running lines with their vehicles.
POSITION_BODY = T.StructType([
    T.StructField("hr", T.StringType()),
    T.StructField("l", T.ArrayType(POSITION_LINE)),
])

# A garage response: the same shape, listing parked vehicles.
GARAGE_BODY = T.StructType([
    T.StructField("hr", T.StringType()),
    T.StructField("l", T.ArrayType(GARAGE_LINE)),
])

COMPANY = T.StructType([
    T.StructField("code_area_operation", T.IntegerType()),
    T.StructField("company_reference_code", T.IntegerType()),
    T.StructField("company_name", T.StringType()),
])

# One list-valued entry of an operator directory response: areas, each with operators.
DIRECTORY_AREAS = T.ArrayType(T.StructType([
    T.StructField("a", T.IntegerType()),
    T.StructField("e", T.ArrayType(T.StructType([
        T.StructField("a", T.IntegerType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("n", T.StringType()),
    ]))),
]))

# Records as a message broker delivers them.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LAKE_DATA_COLUMNS = ["line_name", "line_number", "qtd_running_buses", "timestamp"]
HOUR_FOLDERS = ["year", "month", "day", "hour"]

# The hourly lake of running counts; folder columns stay strings so "03" keeps its zero.
RUNNING_LAKE = T.StructType([
    T.StructField("line_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("qtd_running_buses", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()),
])

LINE_CATALOG = T.StructType([
    T.StructField("line_sign_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("region_id", T.LongType()),
])

FLEET_REGIONS = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("region_color", T.StringType()),
])

COMPANY_ALIASES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("fix", T.StringType()),
])

GARAGE_COUNT = T.StructType([
    T.StructField("code_area_operation", T.IntegerType()),
    T.StructField("company_reference_code", T.IntegerType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("total_stopped_buses", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
