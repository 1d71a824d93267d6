"""Small synthetic test inputs: trips, zones, payloads, and deliberately malformed text."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside.schemas import RAW_TRIPS, extend_schema
from kerbside.sources.tables import TABLE_SCHEMAS

NOON = datetime(2025, 1, 6, 12)
JANUARY, FEBRUARY, MARCH = (f"tripdata_2025-0{month}.parquet" for month in (1, 2, 3))

# This wall-clock time does not exist in the test session's time zone: clocks jump from 2:00 to 3:00.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)

ARCHIVE_TRIPS = extend_schema(
    StructType([field for field in RAW_TRIPS if field.name != "airport_fee"]),
    vendorid=LongType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    passenger_count=DoubleType(),
    ratecodeid=DoubleType(),
    booking_fee=DoubleType(),
)


def make_trip(pickup: datetime = NOON, minutes: float = 10, **overrides) -> dict:
    """Build a valid trip record, then apply the given column overrides."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 18.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "source_file": JANUARY,
    } | overrides


def make_metered_trips(count: int, seed: int = 1) -> list[dict]:
    """Generate valid trips across three monthly files, priced by distance, duration and rate code."""
    rng = random.Random(seed)
    trips = []
    for _ in range(count):
        pickup = datetime(2025, 1, 1) + timedelta(seconds=rng.randrange(89 * 86_400))
        miles = round(rng.uniform(0.3, 12), 2)
        minutes = round(miles * rng.uniform(2, 5), 1)
        rate_code = rng.choice([1, 1, 1, 1, 2, 99])
        fare = (
            60.0
            if rate_code == 2
            else round(3 + 2.5 * miles + 0.4 * minutes + rng.random(), 2)
        )
        tip = round(fare * rng.choice([0, 0.1, 0.2]), 2)
        trips.append(
            make_trip(
                pickup,
                minutes,
                vendorid=rng.choice([1, 2]),
                passenger_count=rng.randint(1, 4),
                trip_distance=miles,
                ratecodeid=rate_code,
                pulocationid=rng.randint(1, 8),
                dolocationid=rng.randint(1, 8),
                payment_type=rng.randint(0, 4),
                fare_amount=fare,
                tip_amount=tip,
                total_amount=round(fare + tip + 4, 2),
                source_file=f"tripdata_{pickup:%Y-%m}.parquet",
            )
        )
    return trips


INVALID_TRIPS_BY_RULE = {
    "time_order": make_trip(minutes=0),
    "passenger_count": make_trip(passenger_count=0),
    "trip_distance": make_trip(trip_distance=-0.0),
    "fare_amount": make_trip(fare_amount=-12.0),
    "total_amount": make_trip(total_amount=None),
    "pulocationid": make_trip(pulocationid=266),
    "dolocationid": make_trip(dolocationid=0),
    "vendorid": make_trip(vendorid=3),
    "ratecodeid": make_trip(ratecodeid=7),
    "payment_type": make_trip(payment_type=2**40),
}


def make_edge_case_trips() -> list[dict]:
    return [
        *make_metered_trips(60),
        *INVALID_TRIPS_BY_RULE.values(),
        {"source_file": "only rejects.parquet"},
        *[make_trip()] * 3,
        make_trip(source_file=MARCH),
        make_trip(NOON + timedelta(minutes=10), source_file=FEBRUARY),
        make_trip(extra=None, source_file=FEBRUARY),
        make_trip(extra=None, source_file=MARCH),
        make_trip(extra=0.5, mta_tax=None),
        *(
            make_trip(store_and_fwd_flag=flag)
            for flag in (None, "", "n", "N ", "𝒩", "é" * 3000)
        ),
        make_trip(DST_GAP_TIME, 45.0005, vendorid=6, source_file=MARCH),
        make_trip(
            datetime(2009, 12, 31, 23, 55),
            ratecodeid=6,
            source_file="tripdata_2025-13.parquet",
        ),
        make_trip(passenger_count=2**40, source_file="../été/a=b"),
        make_trip(
            tip_amount=None,
            pulocationid=9,
            dolocationid=265,
            payment_type=6,
            source_file="",
        ),
        make_trip(tip_amount=-9.0, pulocationid=10, dolocationid=264),
        make_trip(total_amount=1000.0, tip_amount=984.0, fare_amount=150.0),
        make_trip(
            datetime(2024, 6, 1),
            trip_distance=math.nan,
            fare_amount=math.nan,
            pulocationid=11,
        ),
        make_trip(
            datetime(2024, 6, 1),
            tip_amount=math.nan,
            tolls_amount=-math.inf,
            pulocationid=12,
        ),
    ]


def rectangle(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def feature(
    location_id: object, geometry_type: str, coordinates: object, **properties
) -> str:
    properties = {
        "locationid": location_id,
        "zone": "Zone",
        "borough": "Borough",
    } | properties
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps(
        {"type": "Feature", "properties": properties, "geometry": geometry}
    )


FEATURES = [
    feature(
        "1", "Polygon", [rectangle(0, 0, 4, 4), rectangle(1, 1, 3, 3)], zone='Île "A"'
    ),
    feature(2, "Polygon", [rectangle(4, 0, 8, 4)[::-1]], zone=None),
    feature("003", "MultiPolygon", [[rectangle(1, 1, 2, 2)], [rectangle(0, 5, 1, 6)]]),
    feature("2", "Polygon", [[[6, 2], [10, 2], [8, 7], [6, 2]]]),
    feature("300", "Polygon", [rectangle(3, 5, 4, 6)]),
    feature("4", "Point", [0, 0]),
    feature("4b", "Polygon", [rectangle(0, 0, 9, 9)]),
    feature(2**31, "Polygon", [rectangle(0, 0, 9, 9)]),
    feature("5", "Polygon", [rectangle(0, 0, 9, 9)])[:-9],
    '{"type": "Feature", "properties": {"locationid": "6"}, "geometry": null}',
    "[]",
]

LOOKUP_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North","Harbour, ""Old""","Inner"',
    '2,"Nowhere","N/A",',
    "",
    '3,"North","Too few"',
    '4,"North","Too","many","fields"',
    '5,"North","Unclosed,Inner',
    '6x,"North","Bad id","Inner"',
    '2147483648,"North","Large id","Inner"',
    '"300",South, Île ,N/A',
    '7,"North","First thought","Inner"',
    '7,"South","Second thought",""',
]


def make_payload(**overrides) -> str:
    """Build a valid scoring request, then apply the given overrides; ``...`` removes a key."""
    fields = {
        "hour": 8,
        "day": 2,
        "duration": 15.5,
        "PULocationID": 1,
        "DOLocationID": 2,
        "passenger_count": 1,
        "RatecodeID": 1,
        "VendorID": 2,
        "trip_distance": 4.0,
    } | overrides
    return json.dumps({key: value for key, value in fields.items() if value is not ...})


def make_route_body(
    metres: object = 3218.68, seconds: object = 600, code: str = "Ok"
) -> str:
    return json.dumps(
        {"code": code, "routes": [{"distance": metres, "duration": seconds}]}
    )


def make_quote(quote_id: int, dep=(0.5, 0.5), arr=(5.0, 1.0), **overrides) -> dict:
    return {
        "quote_id": quote_id,
        "requested_at": NOON,
        **dict(zip(("dep_lon", "dep_lat", "arr_lon", "arr_lat"), (*dep, *arr))),
        "trip_hour": 8,
        "trip_day": 1,
        "passenger_count": 1,
        "ratecodeid": 1,
        "vendorid": 1,
        "manual_mode": False,
    } | overrides


def make_edge_case_tables() -> dict[str, list]:
    response_times = [
        NOON + timedelta(seconds=seconds) for seconds in (0, 0.25, 600, 600.001, -1)
    ]
    payloads = [
        make_payload(),
        make_payload(PULocationID=200, RatecodeID=5),
        make_payload(hour=24, day="2"),
        make_payload(duration=15),
        make_payload(VendorID=None),
        make_payload(day=...),
        make_payload(coupon="x"),
        make_payload()[:-1],
        f"[{make_payload()}]",
        "",
        None,
    ]
    return {
        "raw_trips": make_edge_case_trips(),
        "archive_trips": [
            make_trip(
                datetime(2024, 8, 3),
                source_file="tripdata_2024-08.parquet",
                booking_fee=1.0,
            ),
            make_trip(
                datetime(2024, 8, 3),
                source_file="tripdata_2024-09.parquet",
                booking_fee=2.0,
            ),
            make_trip(),
            make_trip(passenger_count=1.5, ratecodeid=math.nan, pulocationid=2**32 + 1),
            make_trip(passenger_count=2.0**63, ratecodeid=math.inf, vendorid=None),
        ],
        "dim_borough": [
            (1, "North"),
            (2, "South"),
            (3, "North"),
            (4, None),
            (5, "Unused"),
        ],
        "dim_location": [
            (1, "Harbour", "Inner", 1),
            (2, "Harbour", "Inner", 2),
            (3, "harbour ", None, 3),
            (4, None, "Outer", 4),
            (5, "x" * 101, "Outer", None),
            (6, "Lost", "Outer", 77),
            (7, "Market", "Inner", 1),
            (9, "Quiet", "Outer", 2),
            (10, "Refunds", "Outer", 2),
            (264, None, "Unplaced", 4),
        ],
        "dim_payment": [
            (1, "Card"),
            (2, "Cash"),
            (3, "Cash"),
            (4, None),
            (5, "Idle"),
            (6, "Void"),
        ],
        "dim_ratecode": [(1, "Metered"), (2, "Flat"), (6, "Flat"), (7, "Retired")],
        "dim_vendor": [(1, "Meters, Ltd"), (2, None), (7, "Idle")],
        "zone_lookup_lines": list(enumerate(LOOKUP_LINES, start=1)),
        "zone_shapes": list(enumerate(FEATURES, start=1)),
        "score_requests": [
            (i, None if i % 3 else NOON, p) for i, p in enumerate(payloads)
        ]
        * 2,
        "quote_requests": [
            make_quote(1),
            make_quote(
                2, dep=(4.0, 2.0), arr=(2.5, 2.5), manual_mode=None, manual_distance=9.0
            ),
            make_quote(
                3,
                dep=(1.5, 1.5),
                manual_mode=True,
                manual_distance=3.0,
                manual_duration=9.0,
            ),
            make_quote(4, arr=(7.0, 3.0), manual_mode=True, manual_distance=math.nan),
            make_quote(
                5, dep=(None, 1.0), arr=(math.inf, math.nan), trip_day=0, vendorid=9
            ),
            make_quote(6, dep=(3.5, 5.5), requested_at=None),
            make_quote(7, trip_hour=24, trip_day=-(2**31), requested_at=DST_GAP_TIME),
        ],
        "route_responses": [
            (1, 1, response_times[0], make_route_body(1000)),
            (2, 1, response_times[1], make_route_body(2000)),
            (3, 1, response_times[1], make_route_body(3000)),
            (4, 1, response_times[2], make_route_body(code="ok")),
            (5, 1, None, make_route_body(5000)),
            (6, 2, response_times[3], make_route_body(0, 0)),
            (7, 5, response_times[4], make_route_body("12")),
            (8, 5, response_times[0], make_route_body()[:-1]),
            (9, 6, None, make_route_body()),
            (10, None, response_times[0], None),
            (11, 99, response_times[0], "<html>Busy</html>"),
            (12, 7, DST_GAP_TIME + timedelta(minutes=61), make_route_body()),
        ],
    }


def make_arrow_table(rows: list, schema: StructType = RAW_TRIPS) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list, schema: StructType = RAW_TRIPS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_file(path: Path, rows: list, schema: StructType = RAW_TRIPS) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet; any omitted from ``tables`` are written empty."""
    for name, schema in (TABLE_SCHEMAS | {"archive_trips": ARCHIVE_TRIPS}).items():
        write_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)
