"""Running-bus messages: decoding, parsing, validity and conversion to lake rows.

These operators are stateless, so the same code serves a batch read of a
retained topic and a streaming read of the live one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.messages import (
    encode_running_message, is_json_object, message_payload, utf8_text, with_parsed_message,
)
from fleetlake.functions.time import hour_folders, hour_start, local_wall_clock


def message_decode(messages: DataFrame) -> DataFrame:
    """Key bytes as text and the JSON text each value carries (outer string layer removed)."""
    return messages.select(
        "partition", "offset",
        F.col("key").cast("string").alias("key_text"),
        message_payload("value").alias("payload"),
    )


def running_message_parse(messages: DataFrame) -> DataFrame:
    """Typed sign, number and count per message, with a validity flag instead of failures."""
    return with_parsed_message(messages).select("partition", "offset", "m.c", "m.cl", "m.qv", "m.is_valid")


def local_time_shift(messages: DataFrame, zone: str) -> DataFrame:
    """Each message instant with its wall-clock time in the fleet zone."""
    return messages.select("partition", "offset", "timestamp",
                           local_wall_clock("timestamp", zone).alias("local_time"))


def message_validity_summary(messages: DataFrame, zone: str) -> DataFrame:
    """Per local hour: messages, decodable and undecodable ones, null values, single encodings."""
    text = utf8_text("value")
    rows = with_parsed_message(messages).select(
        hour_start(local_wall_clock("timestamp", zone)).alias("hour_start"),
        F.col("m.is_valid").alias("_valid"),
        F.col("value").isNull().alias("_null"),
        F.coalesce(is_json_object(text), F.lit(False)).alias("_once"),
    )
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("_valid").alias("valid"),
        F.count_if(~F.col("_valid")).alias("invalid"),
        F.count_if("_null").alias("null_values"),
        F.count_if("_once").alias("once_encoded"),
    ).select(F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
             "messages", "valid", "invalid", "null_values", "once_encoded")


def messages_to_lake_rows(messages: DataFrame, stamp: Column) -> DataFrame:
    """Lake rows for messages stamped with ``stamp``, a local wall-clock snapshot time.

    Invalid messages keep a row with null data columns, so a lake always holds
    one row per message.
    """
    rows = with_parsed_message(messages).select(
        F.col("m.c").alias("line_name"),
        F.col("m.cl").cast("long").alias("line_number"),
        F.col("m.qv").cast("long").alias("qtd_running_buses"),
        stamp.alias("timestamp"),
    )
    return rows.select("*", *hour_folders("timestamp"))


def message_encode(lake: DataFrame) -> DataFrame:
    """Lake rows with the message value the producer would send for them."""
    return lake.select(
        "line_name", "line_number", "qtd_running_buses",
        encode_running_message(F.col("line_name"), F.col("line_number"), F.col("qtd_running_buses"))
        .alias("value"),
    )
