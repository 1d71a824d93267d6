"""Input and warehouse schemas, including key constraints and column length limits."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
SOURCE_FILE = "source_file"

# Metadata columns of stored tables: the month partition (an integer such as 202511), the source
# file whose merge inserted the row, and a passenger count that overflows the declared column.
MONTH = "year_month"
FIRST_FILE = "first_file"
WIDE_PASSENGER_COUNT = "wide_passenger_count"

# Valid taximeter codes. Zone 264 means "unknown" and 265 means "outside the city".
VENDOR_IDS = (1, 2, 6, 7)
RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)
UNKNOWN_ZONE = 264
MAX_ZONE_ID = 265


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Copy a schema, overriding the types of existing columns and appending new ones."""
    return _build_schema(**{field.name: field.dataType for field in schema} | columns)


TRIPS = _build_schema(
    vendorid=_INT,
    tpep_pickup_datetime=_TIME,
    tpep_dropoff_datetime=_TIME,
    passenger_count=_LONG,
    trip_distance=_DOUBLE,
    ratecodeid=_LONG,
    store_and_fwd_flag=_TEXT,
    pulocationid=_INT,
    dolocationid=_INT,
    payment_type=_LONG,
    fare_amount=_DOUBLE,
    extra=_DOUBLE,
    mta_tax=_DOUBLE,
    tip_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    improvement_surcharge=_DOUBLE,
    total_amount=_DOUBLE,
    congestion_surcharge=_DOUBLE,
    airport_fee=_DOUBLE,
)
TRIP_COLUMNS = tuple(TRIPS.names)
RAW_TRIPS = extend_schema(TRIPS, source_file=_TEXT)

# Trips have no ID, so they are deduplicated on all columns. Pickup time comes first because Spark
# sorts on a prefix of the first key, and pickup time distinguishes nearly all rows.
TRIP_DEDUP_KEY = (PICKUP, *(name for name in TRIP_COLUMNS if name != PICKUP))

FACT_TRIPS = extend_schema(
    TRIPS, passenger_count=_INT, ratecodeid=_INT, payment_type=_INT
)
NUMBERED_TRIPS = StructType([*_build_schema(id=_LONG, first_file=_TEXT), *FACT_TRIPS])
DIM_TIME = _build_schema(
    full_datetime=_TIME, hour=_INT, day=_INT, month=_INT, year=_INT, quarter=_INT
)

# The first column of every dimension is its primary key.
FIXED_DIMENSIONS = {
    "dim_borough": _build_schema(borough_id=_LONG, borough_name=_TEXT),
    "dim_location": _build_schema(
        location_id=_LONG, zone_name=_TEXT, service_zone=_TEXT, borough_id=_LONG
    ),
    "dim_payment": _build_schema(payment_id=_LONG, payment_type=_TEXT),
    "dim_ratecode": _build_schema(ratecodeid=_LONG, description=_TEXT),
    "dim_vendor": _build_schema(vendorid=_LONG, vendor_name=_TEXT),
}
WAREHOUSE_TABLES = {"fact_trips": FACT_TRIPS, "dim_time": DIM_TIME, **FIXED_DIMENSIONS}

# Row counts recorded for each source file merged into the warehouse.
LOAD_LOG = _build_schema(
    source_file=_TEXT,
    raw_rows=_LONG,
    clean_rows=_LONG,
    new_facts=_LONG,
    new_times=_LONG,
    total_facts=_LONG,
)

# (referencing table, foreign key columns, referenced dimension)
FOREIGN_KEYS = (
    ("dim_location", ("borough_id",), "dim_borough"),
    ("fact_trips", ("payment_type",), "dim_payment"),
    ("fact_trips", ("ratecodeid",), "dim_ratecode"),
    ("fact_trips", ("vendorid",), "dim_vendor"),
    ("fact_trips", ("pulocationid", "dolocationid"), "dim_location"),
    ("fact_trips", (PICKUP, DROPOFF), "dim_time"),
)

# Maximum lengths of the string columns, in characters.
TEXT_WIDTHS = {
    "fact_trips": {"store_and_fwd_flag": 1},
    "dim_borough": {"borough_name": 100},
    "dim_location": {"zone_name": 100, "service_zone": 50},
    "dim_payment": {"payment_type": 50},
    "dim_ratecode": {"description": 100},
    "dim_vendor": {"vendor_name": 50},
}

ZONE_LOOKUP_LINES = _build_schema(line_no=_LONG, line_text=_TEXT)
ZONE_FEATURES = _build_schema(feature_no=_LONG, feature=_TEXT)
SCORE_REQUESTS = _build_schema(request_id=_LONG, received_at=_TIME, payload=_TEXT)
ROUTE_RESPONSES = _build_schema(
    response_id=_LONG, quote_id=_LONG, fetched_at=_TIME, body=_TEXT
)
QUOTE_REQUESTS = _build_schema(
    quote_id=_LONG,
    requested_at=_TIME,
    dep_lon=_DOUBLE,
    dep_lat=_DOUBLE,
    arr_lon=_DOUBLE,
    arr_lat=_DOUBLE,
    trip_hour=_INT,
    trip_day=_INT,
    passenger_count=_INT,
    ratecodeid=_INT,
    vendorid=_INT,
    manual_mode=BooleanType(),
    manual_distance=_DOUBLE,
    manual_duration=_DOUBLE,
)

ENDPOINT_COLUMNS = ("dep_lon", "dep_lat", "arr_lon", "arr_lat")

# One row per routing service call, with either a response body or an error.
ROUTE_CALLS = _build_schema(
    **dict.fromkeys(ENDPOINT_COLUMNS, _DOUBLE),
    fetched_at=_TIME,
    attempts=_INT,
    body=_TEXT,
    error=_TEXT
)
