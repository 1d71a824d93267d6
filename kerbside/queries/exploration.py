"""The exploratory report and its datasets: distributions, rankings and flows."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import flows, rankings, statistics
from kerbside.plans.reports import write_exploration_report
from kerbside.queries.common import (
    FACTS_CTE,
    DURATION_MINUTES_SQL,
    PLACES_CTE,
    facts_of,
    load_location_dimensions,
    create_reporting_warehouse,
)
from kerbside.queries.dashboard import TRIPS_BY_HOUR_SQL
from kerbside.runtime import checkpoint, unique_shared_path
from kerbside.sources.tables import read_table

QUANTILE_MEASURES = ("total_amount", "fare_amount", "tip_amount", "trip_distance")


def _price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per total amount.

    Checkpointed because callers read the counts twice: for the range, then for the distribution.
    """
    return checkpoint(statistics.count_values(facts_of(spark, data_dir)))


_PRICES_CTE = f"""{FACTS_CTE},
prices AS (
    SELECT total_amount AS x, min(x) OVER () AS lo, max(x) OVER () AS hi,
        stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth
    FROM facts WHERE total_amount < 1000)"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of total amounts below 1000, using 50 equal-width bins."""
    return statistics.histogram(_price_counts(spark, data_dir))


AMOUNT_HISTOGRAM_SQL = f"""
WITH {_PRICES_CTE},
binned AS (
    SELECT x, if(lo = hi, 0, least(floor((x - lo) / (hi - lo) * 50), 49)) AS own FROM prices),
bins AS (SELECT lo, hi, unnest(range(50))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM prices))
SELECT bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
    count(x) AS trips
FROM bins LEFT JOIN binned ON own = bin GROUP BY bin, lo, hi"""


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of total amounts below 1000, scaled to the histogram."""
    return statistics.density_curve(_price_counts(spark, data_dir))


AMOUNT_DENSITY_SQL = f"""
WITH {_PRICES_CTE},
terms AS (SELECT *, unnest(range(200))::INT AS point FROM prices WHERE lo < hi),
placed AS (SELECT *, lo + point * (hi - lo) / 199 AS amount FROM terms)
SELECT point, amount,
    sum(exp(-pow((amount - x) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi()) * (hi - lo) / 50)
        AS height
FROM placed GROUP BY point, amount"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of total amount, fare, tip and distance per rate code."""
    facts = facts_of(spark, data_dir)
    return statistics.approximate_quantiles(facts, "ratecodeid", QUANTILE_MEASURES)


def top_zones_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pickup zone names by revenue."""
    locations = read_table(spark, data_dir, "dim_location")
    return rankings.top_zones_by_revenue(facts_of(spark, data_dir), locations)


TOP_ZONES_SQL = f"""
WITH {FACTS_CTE}
SELECT zone_name, sum(total_amount) AS revenue,
    (row_number() OVER (ORDER BY round(revenue, 2) DESC, zone_name NULLS LAST))::INT AS position
FROM facts JOIN dim_location ON location_id = pulocationid
GROUP BY zone_name QUALIFY position <= 20"""


def borough_mean_amount_and_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup boroughs by mean total amount and by mean tip."""
    return rankings.borough_means(
        facts_of(spark, data_dir), *load_location_dimensions(spark, data_dir)
    )


BOROUGH_MEANS_SQL = f"""
WITH {FACTS_CTE}, {PLACES_CTE}
SELECT borough_name, avg(total_amount) AS avg_total, avg(tip_amount) AS avg_tip,
    (rank() OVER (ORDER BY round(avg_total, 6) DESC NULLS FIRST))::INT AS total_rank,
    (rank() OVER (ORDER BY round(avg_tip, 6) DESC NULLS FIRST))::INT AS tip_rank
FROM facts JOIN places ON location_id = pulocationid GROUP BY borough_name"""


def payment_trips_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean tip for each payment type in use."""
    payments = read_table(spark, data_dir, "dim_payment")
    return rankings.payment_trips_and_tips(facts_of(spark, data_dir), payments)


PAYMENT_TRIPS_AND_TIPS_SQL = f"""
WITH {FACTS_CTE}
SELECT dim_payment.payment_type, count(*) AS trips, avg(tip_amount) AS avg_tip
FROM facts JOIN dim_payment ON payment_id = facts.payment_type GROUP BY 1 ORDER BY trips DESC"""


def trips_by_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for each rate code in use, to identify rare codes."""
    rate_codes = read_table(spark, data_dir, "dim_ratecode")
    return rankings.trips_by_ratecode(facts_of(spark, data_dir), rate_codes)


TRIPS_BY_RATECODE_SQL = f"""
WITH {FACTS_CTE}
SELECT ratecodeid, count(*) AS trips
FROM dim_ratecode JOIN facts USING (ratecodeid) GROUP BY 1 ORDER BY trips DESC"""


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for each origin-destination borough pair."""
    return flows.borough_flows(
        facts_of(spark, data_dir), *load_location_dimensions(spark, data_dir)
    )


BOROUGH_FLOWS_SQL = f"""
WITH {FACTS_CTE}, {PLACES_CTE}
SELECT a.borough_name AS origin, b.borough_name AS destination, count(*) AS trips
FROM facts
JOIN places a ON a.location_id = pulocationid JOIN places b ON b.location_id = dolocationid
GROUP BY ALL"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return borough flows as an origin-destination matrix, filling missing pairs with zero."""
    return flows.flow_matrix(borough_flows(spark, data_dir))


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH flows AS ({BOROUGH_FLOWS_SQL}),
cells AS (
    SELECT origin, unnest((SELECT list(DISTINCT destination) FROM flows)) AS destination, 0 AS trips
    FROM (SELECT DISTINCT origin FROM flows)
    UNION ALL FROM flows)
SELECT origin, list(destination ORDER BY destination NULLS LAST) AS destinations,
    list(trips ORDER BY destination NULLS LAST) AS trips
FROM (SELECT origin, destination, max(trips) AS trips FROM cells GROUP BY ALL) GROUP BY origin"""


def zone_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, mean total amount, and median distance and duration per zone pair.

    Pairs are ranked by trip count within each pickup zone.
    """
    return flows.zone_pair_summary(facts_of(spark, data_dir))


ZONE_PAIR_SUMMARY_SQL = f"""
WITH {FACTS_CTE},
pairs AS (
    SELECT pulocationid, dolocationid, count(*) AS trips, avg(total_amount) AS avg_total,
        list_sort(list(trip_distance)) AS miles, list_sort(list({DURATION_MINUTES_SQL})) AS minutes
    FROM facts GROUP BY ALL)
SELECT pulocationid, dolocationid, trips, avg_total,
    (miles[(trips + 1) // 2] + miles[trips // 2 + 1]) / 2 AS median_distance,
    (minutes[(trips + 1) // 2] + minutes[trips // 2 + 1]) / 2 AS median_duration,
    (row_number() OVER (PARTITION BY pulocationid ORDER BY trips DESC, dolocationid))::INT
        AS position
FROM pairs"""


def zone_flow_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state distribution of cabs, treating zone flows as a Markov chain."""
    return flows.steady_state(facts_of(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine exploratory report datasets and return their row counts."""
    warehouse = create_reporting_warehouse(spark, data_dir)
    return write_exploration_report(
        spark, warehouse, unique_shared_path(spark, "exploration")
    )


EXPLORATION_DATASETS = {
    "amount_histogram": AMOUNT_HISTOGRAM_SQL,
    "amount_density": AMOUNT_DENSITY_SQL,
    "trips_by_hour": TRIPS_BY_HOUR_SQL,
    "top_zones_by_revenue": TOP_ZONES_SQL,
    "borough_mean_amount_and_tip": BOROUGH_MEANS_SQL,
    "payment_trips_and_tips": PAYMENT_TRIPS_AND_TIPS_SQL,
    "borough_flows": BOROUGH_FLOWS_SQL,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX_SQL,
    "trips_by_ratecode": TRIPS_BY_RATECODE_SQL,
}

EXPLORATION_SIZES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, (SELECT count(*) FROM ({sql})) AS row_count,
        (WITH {FACTS_CTE} SELECT count(*) FROM facts) AS fact_rows"""
    for name, sql in EXPLORATION_DATASETS.items()
)
