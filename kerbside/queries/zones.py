"""Queries for the zone lookup file, zone geometries, and the zone map layer."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.dimensions import merge_lookup, store_dimensions
from kerbside.plans.reports import write_map_layer
from kerbside.queries.common import (
    FACTS_CTE,
    PLACES_CTE,
    facts_of,
    load_location_dimensions,
)
from kerbside.runtime import unique_shared_path
from kerbside.sources.tables import read_table
from kerbside.sources.warehouse import Warehouse
from kerbside.sources.zone_lookup import check_header, parse_lookup
from kerbside.sources.zone_shapes import describe_features


def _load_lookup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "zone_lookup_lines")
    check_header(lines_df, strict=False)
    return lines_df


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone lookup CSV file, flagging malformed lines."""
    return parse_lookup(_load_lookup_lines(spark, data_dir))


ZONE_LOOKUP_SQL = """
WITH cut AS (
    SELECT line_no, line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
    FROM zone_lookup_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_lookup_lines) AND line_text <> ''),
parsed AS (
    SELECT line_no, [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN written] AS fields,
        len(written) = 4 AND array_to_string(written, ',') = line_text
            AND regexp_full_match(fields[1], '[0-9]+') AND try_cast(fields[1] AS INT) NOTNULL AS ok,
        if(ok, [nullif(nullif(f, ''), 'N/A') FOR f IN fields], NULL) AS kept
    FROM cut)
SELECT line_no, if(ok, 'ok', 'bad') AS status, kept[1]::INT AS location_id,
    kept[2] AS borough_name, kept[3] AS zone_name, kept[4] AS service_zone
FROM parsed"""


def upsert_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zone lookup into a stored location dimension and report each row's action."""
    warehouse = Warehouse(spark, unique_shared_path(spark, "warehouse"))
    locations_df, boroughs_df = load_location_dimensions(spark, data_dir)
    store_dimensions(
        warehouse, {"dim_location": locations_df, "dim_borough": boroughs_df}
    )
    return merge_lookup(warehouse, _load_lookup_lines(spark, data_dir))


UPSERTED_ZONES_SQL = f"""
WITH updates AS (
    SELECT location_id::BIGINT AS location_id, zone_name, service_zone,
        (SELECT min(borough_id) FROM dim_borough b WHERE b.borough_name = l.borough_name)
            AS borough_id
    FROM ({ZONE_LOOKUP_SQL}) l WHERE status = 'ok'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY l.location_id))
SELECT location_id, coalesce(u.zone_name, d.zone_name) AS zone_name,
    coalesce(u.service_zone, d.service_zone) AS service_zone,
    coalesce(u.borough_id, d.borough_id) AS borough_id,
    CASE WHEN d.location_id IS NULL THEN 'inserted'
        WHEN coalesce(u.zone_name, d.zone_name) IS DISTINCT FROM d.zone_name
            OR coalesce(u.service_zone, d.service_zone) IS DISTINCT FROM d.service_zone
            OR coalesce(u.borough_id, d.borough_id) IS DISTINCT FROM d.borough_id THEN 'updated'
        ELSE 'unchanged' END AS action
FROM dim_location d FULL JOIN updates u USING (location_id)"""


def read_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and bounding box of each GeoJSON zone, flagging invalid features."""
    return describe_features(read_table(spark, data_dir, "zone_shapes"))


SHAPES_CTE = """
features AS (
    SELECT feature_no, if(json_valid(feature), feature, 'null')::JSON AS doc FROM zone_shapes),
judged AS (
    SELECT feature_no, doc, doc->>'$.properties.locationid' AS written_id,
        CASE doc->>'$.geometry.type'
            WHEN 'Polygon' THEN [try_cast(doc->'$.geometry.coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(doc->'$.geometry.coordinates' AS DOUBLE[][][][])
        END AS shape,
        CASE WHEN json_type(doc) <> 'OBJECT' THEN 'malformed' WHEN shape IS NULL THEN 'no_area'
            WHEN regexp_full_match(doc->'$.properties.locationid', '-?[0-9]+|"[0-9]+"')
                AND try_cast(written_id AS INT) NOTNULL THEN 'ok'
            ELSE 'no_id' END AS status
    FROM features),
shapes AS (
    SELECT feature_no, try_cast(written_id AS INT) AS location_id,
        doc->>'$.properties.zone' AS zone_name, doc->>'$.properties.borough' AS borough_name, shape
    FROM judged WHERE status = 'ok')"""

ZONE_SHAPES_SQL = f"""
WITH {SHAPES_CTE}
SELECT feature_no, status, location_id, zone_name, borough_name, len(s.shape)::INT AS polygons,
    (len(flatten(s.shape)) - len(s.shape))::INT AS holes, len(points)::INT AS vertices,
    list_min([p[1] FOR p IN points]) AS min_lon, list_min([p[2] FOR p IN points]) AS min_lat,
    list_max([p[1] FOR p IN points]) AS max_lon, list_max([p[2] FOR p IN points]) AS max_lat
FROM judged
LEFT JOIN (SELECT *, flatten(flatten(shape)) AS points FROM shapes) s USING (feature_no)"""


def zone_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write zone geometries with their pickup metrics as GeoJSON and return the metrics."""
    return write_map_layer(
        facts_of(spark, data_dir),
        *load_location_dimensions(spark, data_dir),
        read_table(spark, data_dir, "zone_shapes"),
        unique_shared_path(spark, "map-layer"),
    )


ZONE_MAP_LAYER_SQL = f"""
WITH {FACTS_CTE}, {PLACES_CTE}, {SHAPES_CTE}
SELECT feature_no, places.location_id, places.zone_name, places.borough_name, count(*) AS trips,
    sum(total_amount) AS revenue, log10(count(*) + 1) AS color_scale
FROM facts JOIN places ON places.location_id = pulocationid
JOIN shapes ON shapes.location_id = pulocationid
GROUP BY ALL"""
