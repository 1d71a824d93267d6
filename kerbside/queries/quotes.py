"""Quote requests from the map form: zones, routes, features and comparisons with trip history."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import quotes
from kerbside.operators.routes import with_route_metrics
from kerbside.operators.spatial import ZoneIndex
from kerbside.queries.common import FACTS_CTE, facts_of
from kerbside.queries.exploration import ZONE_PAIR_SUMMARY_SQL
from kerbside.queries.zones import SHAPES_CTE
from kerbside.sources.request_logs import read_quote_requests, read_route_responses
from kerbside.sources.tables import read_table, table_path
from kerbside.sources.zone_shapes import usable_zones


def _load_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quote_requests(spark, table_path(data_dir, "quote_requests"))


def _load_route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_route_responses(spark, table_path(data_dir, "route_responses"))


def _build_zone_index(spark: SparkSession, data_dir: str) -> ZoneIndex:
    return ZoneIndex.build(usable_zones(read_table(spark, data_dir, "zone_shapes")))


def label_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rate code, vendor and day labels for each quote request."""
    return quotes.label_quotes(
        read_table(spark, data_dir, "quote_requests"),
        read_table(spark, data_dir, "dim_vendor"),
        read_table(spark, data_dir, "dim_ratecode"),
    )


QUOTE_LABELS_SQL = f"""
SELECT quote_id, description AS rate_name, vendor_name,
    if(trip_day > 0, {list(quotes.FORM_DAYS)}[trip_day], NULL) AS day_name
FROM quote_requests LEFT JOIN dim_ratecode USING (ratecodeid) LEFT JOIN dim_vendor USING (vendorid)
"""


def assign_quote_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zones containing each quote request's pickup and dropoff points."""
    return quotes.locate_endpoints(
        _load_quote_requests(spark, data_dir), _build_zone_index(spark, data_dir)
    )


QUOTE_ZONES_SQL = f"""
WITH {SHAPES_CTE},
points AS (
    SELECT quote_id, 'dep' AS endpoint, dep_lon AS x, dep_lat AS y FROM quote_requests
    UNION ALL SELECT quote_id, 'arr', arr_lon, arr_lat FROM quote_requests),
polygons AS (
    SELECT feature_no, generate_subscripts(shape, 1) AS polygon_no, unnest(shape) AS rings
    FROM shapes),
rings AS (
    SELECT feature_no, polygon_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
    FROM polygons),
edges AS (
    SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (
        SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)),
rays AS (
    SELECT quote_id, endpoint, feature_no, polygon_no, ring_no,
        count(*) FILTER ((y1 > y) <> (y2 > y) AND x - x1 < (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
            AS inside,
        bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)) AS touches
    FROM points JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE isfinite(x) GROUP BY ALL),
hits AS (
    SELECT quote_id, endpoint, feature_no FROM rays
    GROUP BY quote_id, endpoint, feature_no, polygon_no
    HAVING bool_or(ring_no = 1) AND bool_and(inside = (ring_no = 1) AND NOT touches)),
winners AS (SELECT quote_id, endpoint, min(feature_no) AS feature_no FROM hits GROUP BY ALL)
SELECT quote_id, endpoint, feature_no, coalesce(location_id, 264) AS location_id,
    if(feature_no IS NULL, 'Unknown', zone_name) AS zone_name,
    if(feature_no IS NULL, 'Unknown', borough_name) AS borough_name
FROM points LEFT JOIN winners USING (quote_id, endpoint) LEFT JOIN shapes USING (feature_no)"""


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse distance (miles) and duration (minutes) from route responses; null for failed calls."""
    return with_route_metrics(_load_route_responses(spark, data_dir)).drop("fetched_at")


ROUTES_CTE = """
bodies AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS doc,
        (doc->>'$.code') = 'Ok'
            AND json_type(doc, '$.routes[0].distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(doc, '$.routes[0].duration') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS usable
    FROM route_responses),
routes AS (
    SELECT response_id, quote_id, fetched_at,
        if(usable, (doc->>'$.routes[0].distance')::DOUBLE / 1609.34, NULL) AS distance_miles,
        if(usable, (doc->>'$.routes[0].duration')::DOUBLE / 60, NULL) AS duration_minutes
    FROM bodies)"""

ROUTE_METRICS_SQL = f"WITH {ROUTES_CTE} SELECT * EXCLUDE (fetched_at) FROM routes"


def quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine model features from each quote request's form fields, endpoints and route."""
    return quotes.quote_features(
        _load_quote_requests(spark, data_dir),
        _load_route_responses(spark, data_dir),
        _build_zone_index(spark, data_dir),
    )


QUOTE_FEATURES_SQL = f"""
WITH {ROUTES_CTE},
latest AS (
    FROM routes WHERE distance_miles NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY quote_id ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1),
ends AS (
    SELECT quote_id, max(location_id) FILTER (endpoint = 'dep') AS pulocationid,
        max(location_id) FILTER (endpoint = 'arr') AS dolocationid
    FROM ({QUOTE_ZONES_SQL}) GROUP BY quote_id),
assembled AS (
    SELECT quote_id, trip_hour AS hour, try(trip_day - 1) AS day,
        if(manual_mode, manual_duration, coalesce(duration_minutes, 0)) AS duration,
        pulocationid, dolocationid, passenger_count::BIGINT AS passenger_count,
        ratecodeid, vendorid,
        if(manual_mode, manual_distance, coalesce(distance_miles, 0)) AS trip_distance,
        CASE WHEN manual_mode THEN 'manual' WHEN response_id NOTNULL THEN 'route' ELSE 'none' END
            AS route_source
    FROM quote_requests JOIN ends USING (quote_id) LEFT JOIN latest USING (quote_id))
SELECT *, CASE WHEN route_source = 'none' THEN 'no_route'
    WHEN hour BETWEEN 0 AND 23 AND day BETWEEN 0 AND 6 AND passenger_count BETWEEN 1 AND 7
        AND pulocationid BETWEEN 1 AND 265 AND dolocationid BETWEEN 1 AND 265
        AND (ratecodeid BETWEEN 1 AND 5 OR ratecodeid = 99) AND vendorid IN (1, 2)
        AND duration >= 0 AND trip_distance >= 0 AND isfinite(duration) AND isfinite(trip_distance)
    THEN 'ok' ELSE 'invalid' END AS status
FROM assembled"""


def quote_demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quote request volume with actual trip volume per pickup zone."""
    return quotes.demand_by_zone(
        _load_quote_requests(spark, data_dir),
        _build_zone_index(spark, data_dir),
        facts_of(spark, data_dir),
        read_table(spark, data_dir, "dim_location"),
    )


QUOTE_DEMAND_SQL = f"""
WITH {FACTS_CTE},
asked AS (
    SELECT location_id, count(*) AS n FROM ({QUOTE_ZONES_SQL}) WHERE endpoint = 'dep' GROUP BY 1),
driven AS (SELECT pulocationid AS location_id, count(*) AS n FROM facts GROUP BY 1)
SELECT location_id, zone_name, coalesce(asked.n, 0) AS quotes, coalesce(driven.n, 0) AS trips,
    quotes / sum(asked.n) OVER () AS quote_share, trips / sum(driven.n) OVER () AS trip_share
FROM dim_location LEFT JOIN asked USING (location_id) LEFT JOIN driven USING (location_id)"""


def quoted_routes_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare routed distances and durations with historical medians for the same zone pair."""
    features = quote_features(spark, data_dir)
    return quotes.routes_against_history(features, facts_of(spark, data_dir))


ROUTES_AGAINST_HISTORY_SQL = f"""
SELECT quote_id, pulocationid, dolocationid, trip_distance, duration,
    coalesce(trips, 0) AS history_trips, trip_distance / median_distance AS distance_ratio,
    duration / median_duration AS duration_ratio
FROM ({QUOTE_FEATURES_SQL}) LEFT JOIN ({ZONE_PAIR_SUMMARY_SQL}) USING (pulocationid, dolocationid)
WHERE route_source = 'route'"""
