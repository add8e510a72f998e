"""Feed responses parsed element by element, so that one odd element costs no other."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.messages import is_json_object


def response_document(body: Column) -> Column:
    """``hr`` and ``l``, the list elements as JSON text; null unless the body is one JSON object."""
    return F.when(is_json_object(body), F.from_json(body, "hr string, l array<string>"))


def parse_lines(elements: Column, line: T.StructType) -> Column:
    """Line elements given as JSON text, typed as ``line``, and each vehicle in them on its own.

    An element that is not an object keeps its place, with null fields.
    """
    vehicle = line["vs"].dataType.elementType
    text_line = T.StructType([T.StructField("vs", T.ArrayType(T.StringType())) if f.name == "vs" else f for f in line])
    lines = F.transform(elements, lambda e: F.from_json(e, text_line))

    def with_vehicles(x: Column) -> Column:
        vehicles = F.transform(x["vs"], lambda v: F.from_json(v, vehicle))
        return F.struct(*[(vehicles if f.name == "vs" else x[f.name]).alias(f.name) for f in line])

    return F.transform(lines, with_vehicles)
