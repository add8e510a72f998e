"""Vehicles followed from one response to the next: speed, bunching and garage movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.messages import encode_twice, message_payload
from fleetlake.functions.responses import parse_lines, response_document
from fleetlake.functions.time import hour_start, instant, local_wall_clock, snapshot_minute
from fleetlake.operators.positions import position_vehicles_flatten
from fleetlake.schemas import GARAGE_LINE

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def located_vehicles(snapshots: DataFrame) -> DataFrame:
    """Vehicle entries that name their vehicle and a point on earth."""
    return position_vehicles_flatten(snapshots).where(
        F.col("p").isNotNull() & F.col("py").between(-90, 90) & F.col("px").between(-180, 180))


def line_speed_hourly(snapshots: DataFrame, zone: str, max_leg_seconds: float = 300.0) -> DataFrame:
    """Average speed per line and local hour, from each vehicle's successive fixes.

    A leg joins a fix to the vehicle's next one if both are on the same line and
    close in time.  It counts in the hour of its earlier fix.  The straight
    distance between fixes is a lower bound of the way driven.
    """
    fixes = located_vehicles(snapshots).select("p", instant("ta").alias("ta"), "snapshot_id", "c", "cl", "py", "px")
    newest = F.max(F.struct("snapshot_id", "c", "cl", "py", "px")).alias("fix")
    once = fixes.where(F.col("ta").isNotNull()).groupBy("p", "ta").agg(newest)
    following = F.lead(F.struct("ta", "fix")).over(Window.partitionBy("p").orderBy("ta"))
    legs = once.withColumn("next", following)
    a, b = F.col("fix"), F.col("next.fix")
    seconds = (F.unix_micros("next.ta") - F.unix_micros("ta")) / F.lit(1_000_000.0)
    legs = legs.where((a["c"] == b["c"]) & (a["cl"] == b["cl"]) & (seconds <= max_leg_seconds)).select(
        "p", a["c"].alias("c"), a["cl"].alias("cl"), hour_start(local_wall_clock("ta", zone)).alias("hour_start"),
        distance_km(a["py"], a["px"], b["py"], b["px"]).alias("_km"), seconds.alias("_seconds"))
    per_vehicle = legs.groupBy("c", "cl", "hour_start", "p").agg(
        F.count(F.lit(1)).alias("_legs"), F.sum("_km").alias("_km"), F.sum("_seconds").alias("_seconds"))
    return per_vehicle.groupBy("c", "cl", "hour_start").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("_legs").alias("legs"), F.sum("_km").alias("distance_km"),
        (F.sum("_km") / (F.sum("_seconds") / 3600)).alias("speed_kmh"))


def line_bunching(snapshots: DataFrame, bunched_metres: float = 200.0) -> DataFrame:
    """Per response and line with two or more vehicles: how many run close to another, and the closest pair.

    The vehicles of one line in one response are few; each looks for its nearest
    neighbour inside that list, so no pairs are written out.
    """
    lists = located_vehicles(snapshots).groupBy("snapshot_id", "c", "cl").agg(
        F.collect_set(F.struct("p", "py", "px")).alias("entries"))
    lists = lists.withColumn("vehicles", F.size(F.array_distinct("entries.p")).cast("long")).where("vehicles > 1")

    def with_nearest(e: Column) -> Column:
        others = F.filter("entries", lambda o: o["p"] != e["p"])
        metres = F.transform(others, lambda o: distance_km(e["py"], e["px"], o["py"], o["px"]) * 1000)
        return F.struct(e["p"].alias("p"), F.array_min(metres).alias("metres"))

    near = lists.withColumn("nearest", F.transform("entries", with_nearest))
    close = F.filter("nearest", lambda n: n["metres"] < bunched_metres)
    return near.select(
        "snapshot_id", "c", "cl", "vehicles",
        F.size(F.array_distinct(F.transform(close, lambda n: n["p"]))).cast("long").alias("bunched"),
        F.array_min("nearest.metres").alias("closest_m"))


def garage_poll_messages(garage: DataFrame) -> DataFrame:
    """Each garage response as a keyed message that carries its operator and poll time.

    The poll time (microseconds since 1970) travels in the message, so a late or
    repeated sending doesn't move the response to another poll.
    """
    record = F.struct("company_reference_code", F.unix_micros("fetched_at").alias("polled_at"), "body")
    return garage.select(F.encode(F.col("response_id").cast("string"), "UTF-8").alias("key"),
                         encode_twice(record).alias("value"))


def garage_vehicle_movements(messages: DataFrame) -> DataFrame:
    """Vehicles that left or entered an operator's garage between one poll and the next.

    A response without a list of lines, such as an error page, is no poll; an empty
    list is one.  Each vehicle's polls are compared with those of its operator, so a
    vehicle costs one row per poll, never a pair of whole garages.
    """
    record = F.from_json(message_payload("value"), "company_reference_code int, polled_at long, body string")
    responses = messages.select(record.alias("m")).select(
        "m.company_reference_code", snapshot_minute(F.timestamp_micros("m.polled_at")).alias("at"),
        response_document(F.col("m.body"))["l"].alias("l")).where(F.col("l").isNotNull())
    operator = Window.partitionBy("company_reference_code").orderBy("at")
    polls = responses.select("company_reference_code", "at").distinct().select(
        "*", F.lag("at").over(operator).alias("before"), F.lead("at").over(operator).alias("after"))
    lines = responses.select("company_reference_code", "at", F.explode(parse_lines(F.col("l"), GARAGE_LINE)).alias("x"))
    parked = (lines.select("company_reference_code", "at", F.explode("x.vs.p").alias("p"))
              .where(F.col("p").isNotNull()).distinct())
    vehicle = Window.partitionBy("company_reference_code", "p").orderBy("at")
    seen = parked.join(polls, ["company_reference_code", "at"]).select(
        "*", F.lag("at").over(vehicle).alias("seen_before"), F.lead("at").over(vehicle).alias("seen_after"))
    entered = F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("seen_before"))
    left = F.col("after").isNotNull() & ~F.col("after").eqNullSafe(F.col("seen_after"))

    def move(name: str, start: str, end: str) -> Column:
        return F.struct(F.lit(name).alias("movement"), F.col(start).alias("from_time"), F.col(end).alias("to_time"))

    moves = F.array_compact(F.array(F.when(entered, move("in", "before", "at")), F.when(left, move("out", "at", "after"))))
    return seen.select("company_reference_code", "p", F.inline(moves))
