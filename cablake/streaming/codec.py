"""The ride message codec: encode trips as JSON messages, decode and validate them.

A message value is a UTF-8 JSON object with 18 fields in yellow order.
Times are one-element arrays of ``yyyy-MM-dd HH:mm:ss`` text, ids and counts
are JSON integers, vendor and payment type are strings, and money and
distance are decimal text. Decoding keeps a message only when every field is
present, non-null and of its wire type; a quoted number where an integer
belongs is invalid.

Decoding parses each value once, reading every field as a ``VARIANT``, so
the exact JSON type of each field can be checked without Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.functions.time import TIME_PATTERN, format_seconds, parse_timestamp
from cablake.schemas import MONEY, RIDE_FIELDS, RIDE_FROM_YELLOW

DECIMAL_TEXT = r"^-?\d+(\.\d+)?\z"


# Each ride field is read as a VARIANT, so its JSON type can be checked exactly.
_WIRE = T.StructType(
    [T.StructField(name, T.VariantType(), True) for name, _ in RIDE_FIELDS]
    + [T.StructField("_corrupt_record", T.StringType(), True)]
)

_STRICT = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def decoded_fields(r: Column) -> tuple[list[Column], Column]:
    """Typed ride fields from the parsed record ``r``, and whether every field is valid."""
    fields = []
    valid = F.lit(True)
    for name, kind in RIDE_FIELDS:
        v = r[name]
        t = F.schema_of_variant(v)
        if kind == "string":
            out = F.try_variant_get(v, "$", "string")
            ok = t == "STRING"
        elif kind == "int":
            out = F.try_variant_get(v, "$", "int")
            ok = (t == "BIGINT") & out.isNotNull()
        elif kind == "decimal":
            raw = F.try_variant_get(v, "$", "string")
            out = F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast(MONEY))
            ok = (t == "STRING") & out.isNotNull()
        else:  # one-element array of time text
            arr = F.try_variant_get(v, "$", "array<string>")
            first = F.try_element_at(arr, F.lit(1))
            out = parse_timestamp(first)
            ok = (t == "ARRAY<STRING>") & (F.size(arr) == 1) & first.rlike(TIME_PATTERN) & out.isNotNull()
        fields.append(out.alias(name))
        valid = valid & F.coalesce(ok, F.lit(False))
    return fields, valid


RIDE_COLUMNS = [name for name, _ in RIDE_FIELDS]


def decode(messages: DataFrame) -> DataFrame:
    """Messages with their decoded fields and a ``valid`` flag; keeps the topic columns.

    Each value is parsed once, straight into one VARIANT per ride field; text
    that is not a single well-formed JSON object is flagged by the parser.
    The decode also counts messages and valid ones (observed metrics named
    ``ride_decode_*``), which keeps Spark from copying the parse into later filters.
    """
    text = F.col("value").cast("string")
    parsed = messages.withColumns(
        {
            "__r": F.from_json(text, _WIRE, _STRICT),
            # The parser stops after the first value; within brackets, the whole text must be one.
            "__whole": F.is_valid_utf8(text) & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1),
        }
    )
    r = F.col("__r")
    fields, fields_ok = decoded_fields(r)
    valid = F.coalesce(F.col("__whole") & r.isNotNull() & r["_corrupt_record"].isNull() & fields_ok, F.lit(False))
    out = parsed.select(*messages.columns, *fields, valid.alias("valid"))
    return out.observe(
        f"ride_decode_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
    )


def valid_rides(messages: DataFrame) -> DataFrame:
    """(partition, offset, broker timestamp, decoded fields) of the valid messages."""
    d = decode(messages)
    return d.where("valid").select("partition", "offset", "timestamp", *RIDE_COLUMNS)


def encode_rides(yellow: DataFrame) -> DataFrame:
    """(key, value) messages from typed yellow trips: key is the pickup zone as text."""
    src = RIDE_FROM_YELLOW

    def time_array(c: str) -> Column:
        return F.array(format_seconds(c))

    parts = []
    for name, kind in RIDE_FIELDS:
        c = src[name]
        if kind == "time":
            parts.append(time_array(c).alias(name))
        elif kind == "int":
            parts.append(F.col(c).cast("int").alias(name))
        elif kind == "string":
            parts.append(F.col(c).cast("string").alias(name))
        else:
            # A plain cast would write small amounts with an exponent in some sessions.
            parts.append(F.replace(F.format_number(F.col(c).cast(MONEY), 9), F.lit(","), F.lit("")).alias(name))
    value = F.encode(F.to_json(F.struct(*parts)), "UTF-8")
    return yellow.select(F.col(src["pu_location_id"]).cast("string").alias("key"), value.alias("value"))
