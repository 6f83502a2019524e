"""Column layouts of the trip services, the zone lookup and the ride message.

A :class:`Service` record replaces per-service copies of the same logic: it
knows the release's column order and types, the prefix of its timestamp
columns and the constants that stand in for columns the service lacks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TS = T.TimestampNTZType()

# Money and distance columns in the warehouse models.
MONEY = T.DecimalType(38, 9)


@dataclass(frozen=True)
class Service:
    """One trip service as it is released: name, columns in file order, time prefix."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    pickup: str
    dropoff: str
    defaults: dict[str, tuple[object, T.DataType]] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def header(self) -> str:
        return ",".join(self.names)


# Green release order.
GREEN = Service(
    name="green",
    columns=(
        ("VendorID", INT),
        ("lpep_pickup_datetime", TS),
        ("lpep_dropoff_datetime", TS),
        ("store_and_fwd_flag", STRING),
        ("RatecodeID", INT),
        ("PULocationID", INT),
        ("DOLocationID", INT),
        ("passenger_count", INT),
        ("trip_distance", DOUBLE),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("ehail_fee", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("payment_type", INT),
        ("trip_type", INT),
        ("congestion_surcharge", DOUBLE),
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
)

# Yellow release order; yellow has no trip_type or ehail_fee, which the
# warehouse fills with the constants 1 and 0.
YELLOW = Service(
    name="yellow",
    columns=(
        ("VendorID", INT),
        ("tpep_pickup_datetime", TS),
        ("tpep_dropoff_datetime", TS),
        ("passenger_count", INT),
        ("trip_distance", DOUBLE),
        ("RatecodeID", INT),
        ("store_and_fwd_flag", STRING),
        ("PULocationID", INT),
        ("DOLocationID", INT),
        ("payment_type", INT),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("congestion_surcharge", DOUBLE),
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    defaults={"trip_type": (1, INT), "ehail_fee": (0, MONEY)},
)

# High-volume for-hire release order.
FHV = Service(
    name="fhv",
    columns=(
        ("hvfhs_license_num", STRING),
        ("dispatching_base_num", STRING),
        ("pickup_datetime", TS),
        ("dropoff_datetime", TS),
        ("PULocationID", INT),
        ("DOLocationID", INT),
        ("SR_Flag", STRING),
    ),
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
)

SERVICES = {s.name: s for s in (GREEN, YELLOW, FHV)}
CAB_SERVICES = (GREEN, YELLOW)

ZONES = T.StructType(
    [
        T.StructField("LocationID", INT, True),
        T.StructField("Borough", STRING, True),
        T.StructField("Zone", STRING, True),
        T.StructField("service_zone", STRING, True),
    ]
)

# Money columns reported per zone and month, in report order.
REVENUE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

# Ride message fields, in yellow order, with their wire form:
# "string", "time" (one-element array of text), "int" (JSON integer), "decimal" (text).
RIDE_FIELDS: tuple[tuple[str, str], ...] = (
    ("vendor_id", "string"),
    ("tpep_pickup_datetime", "time"),
    ("tpep_dropoff_datetime", "time"),
    ("passenger_count", "int"),
    ("trip_distance", "decimal"),
    ("rate_code_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("payment_type", "string"),
    ("fare_amount", "decimal"),
    ("extra", "decimal"),
    ("mta_tax", "decimal"),
    ("tip_amount", "decimal"),
    ("tolls_amount", "decimal"),
    ("improvement_surcharge", "decimal"),
    ("total_amount", "decimal"),
    ("congestion_surcharge", "decimal"),
)

# Yellow columns that feed each ride field, by position.
RIDE_FROM_YELLOW = dict(zip((f for f, _ in RIDE_FIELDS), YELLOW.names))

# Schema of a topic as a stream source returns it.
TOPIC = T.StructType(
    [
        T.StructField("key", STRING, True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", STRING, True),
        T.StructField("partition", INT, True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", TS, True),
        T.StructField("timestampType", INT, True),
    ]
)

# Raw text files, one row per line.
FILE_LINES = T.StructType(
    [
        T.StructField("file_path", STRING, True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", STRING, True),
    ]
)
