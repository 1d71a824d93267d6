"""Fare model input queries: features, dataset splits and scoring request validation."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.model.evaluation import baseline_errors
from kerbside.operators import features
from kerbside.operators.cleaning import filter_plausible_trips
from kerbside.operators.correlation import correlations
from kerbside.operators.features import CATEGORICAL, CORRELATED_FEATURES, FEATURES
from kerbside.operators.score_requests import check_distinct_requests, count_verdicts
from kerbside.operators.splitting import split_name, with_split_buckets
from kerbside.plans.cleaning import narrow_to_realistic
from kerbside.plans.scoring import validate_requests
from kerbside.queries.common import CLEAN_CTE, DURATION_MINUTES_SQL, load_clean_trips
from kerbside.queries.dashboard import correlations_sql
from kerbside.runtime import unique_shared_path
from kerbside.sources.request_logs import read_score_requests
from kerbside.sources.tables import table_path


def realistic_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with known zones and a plausible fare, distance and passenger count."""
    return narrow_to_realistic(load_clean_trips(spark, data_dir))


REALISTIC_TRIPS_SQL = f"""
WITH {CLEAN_CTE}
SELECT * FROM clean
WHERE greatest(pulocationid, dolocationid) < 264 AND fare_amount > 2.5 AND fare_amount < 150
    AND trip_distance < 50 AND passenger_count < 7"""

_TIME_FEATURES_SQL = f"""
    hour(tpep_pickup_datetime)::INT AS hour, (isodow(tpep_pickup_datetime) - 1)::INT AS day,
    {DURATION_MINUTES_SQL} AS duration"""


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine features and the target (total excluding tip) for each clean trip."""
    return features.build_training_features(load_clean_trips(spark, data_dir))


TRAINING_FEATURES_SQL = f"""
WITH {CLEAN_CTE}
SELECT {_TIME_FEATURES_SQL}, pulocationid, dolocationid, passenger_count,
    if(ratecodeid = 6, 99, ratecodeid)::INT AS ratecodeid, vendorid, trip_distance,
    total_amount - tip_amount AS final_amount
FROM clean"""


def exploration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for plausible trips, with the total amount as the target."""
    plausible_trips = filter_plausible_trips(load_clean_trips(spark, data_dir))
    return features.build_exploration_features(plausible_trips).drop(features.TARGET)


EXPLORATION_FEATURES_SQL = f"""
SELECT {_TIME_FEATURES_SQL}, pulocationid, dolocationid, passenger_count,
    ratecodeid::INT AS ratecodeid, vendorid, trip_distance, total_amount
FROM ({REALISTIC_TRIPS_SQL})"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of five features over all plausible trips."""
    return correlations(exploration_features(spark, data_dir), CORRELATED_FEATURES)


FEATURE_CORRELATIONS_SQL = f"""
WITH explored AS ({EXPLORATION_FEATURES_SQL}),
{correlations_sql("explored", {name: name for name in CORRELATED_FEATURES})}"""


def distinct_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the six categorical features, with codes and frequencies."""
    return features.vocabulary(training_features(spark, data_dir))


VOCABULARY_SQL = f"""
SELECT feature, category,
    (rank() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code, count(*) AS trips
FROM (
    SELECT unnest({list(CATEGORICAL)}) AS feature, unnest([{", ".join(CATEGORICAL)}]) AS category
    FROM ({TRAINING_FEATURES_SQL}))
GROUP BY feature, category"""


def split_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign examples to reproducible random train, validation and test splits."""
    examples = with_split_buckets(
        features.build_training_examples(load_clean_trips(spark, data_dir))
    )
    return examples.withColumn("split", split_name()).drop("lot")


def fare_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of two fare baselines: the overall mean and the mean per zone pair."""
    return baseline_errors(
        features.build_training_examples(load_clean_trips(spark, data_dir))
    )


BASELINE_ERROR_SQL = " UNION ALL ".join(
    f"""
    SELECT '{baseline}' AS baseline, count(*) AS n_examples, avg(y) AS mean_target,
        sqrt(avg(pow(y - guess, 2))) AS rmse, 100 * rmse / nullif(mean_target, 0) AS rmse_pct
    FROM (
        SELECT final_amount AS y, avg(y) OVER ({window}) AS guess
        FROM ({TRAINING_FEATURES_SQL}) WHERE isfinite(y))"""
    for baseline, window in (
        ("overall", ""),
        ("zone_pair", "PARTITION BY pulocationid, dolocationid"),
    )
)


def check_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 'ok' or the first validation error per scoring request, and log counts per error."""
    requests_path = table_path(data_dir, "score_requests")
    validated = validate_requests(
        spark, requests_path, unique_shared_path(spark, "checked-requests")
    )
    return validated.select("request_id", "status", "field")


_PAYLOADS_CTE = """
payloads AS (
    SELECT DISTINCT request_id, if(json_valid(payload), payload, 'null')::JSON AS doc
    FROM score_requests),
given AS (
    SELECT request_id, e.key AS field, arg_max(e.type, e.id) AS kind,
        try_cast(arg_max_null(e.value, e.id) AS DOUBLE) AS v
    FROM payloads, json_each(doc) e GROUP BY ALL),
expected AS (
    SELECT request_id, unnest(range(9)) AS place, unnest(['hour', 'day', 'duration', 'PULocationID',
        'DOLocationID', 'passenger_count', 'RatecodeID', 'VendorID', 'trip_distance']) AS field
    FROM payloads),
faults AS (
    SELECT request_id, place, field, CASE WHEN place IS NULL THEN 'unknown_key'
        WHEN kind IS NULL THEN 'missing'
        WHEN if(field IN ('duration', 'trip_distance'), kind <> 'DOUBLE', kind NOT LIKE '%BIGINT')
            THEN 'type'
        WHEN NOT CASE field WHEN 'hour' THEN v BETWEEN 0 AND 23 WHEN 'day' THEN v BETWEEN 0 AND 6
            WHEN 'PULocationID' THEN v BETWEEN 1 AND 265
            WHEN 'DOLocationID' THEN v BETWEEN 1 AND 265
            WHEN 'passenger_count' THEN v BETWEEN 1 AND 7 WHEN 'VendorID' THEN v IN (1, 2)
            WHEN 'RatecodeID' THEN v BETWEEN 1 AND 5 OR v = 99 ELSE v >= 0 END THEN 'range'
        END AS fault
    FROM expected FULL JOIN given USING (request_id, field) WHERE fault NOTNULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place NULLS LAST) = 1),
verdicts AS (
    SELECT request_id, doc,
        if(json_type(doc) = 'OBJECT', coalesce(fault, 'ok'), 'malformed') AS status,
        if(status IN ('missing', 'type', 'range'), field, NULL) AS field
    FROM payloads LEFT JOIN faults USING (request_id))"""

REQUEST_VERDICTS_SQL = (
    f"WITH {_PAYLOADS_CTE} SELECT request_id, status, field FROM verdicts"
)


def _checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_score_requests(spark, table_path(data_dir, "score_requests"))
    return check_distinct_requests(requests)


def score_request_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scoring requests by status and invalid field, to identify common client errors."""
    return count_verdicts(_checked_requests(spark, data_dir))


REQUEST_FAULTS_SQL = f"""
WITH {_PAYLOADS_CTE} SELECT status, field, count(*) AS requests FROM verdicts GROUP BY ALL"""


def _valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked_requests(spark, data_dir).filter("status = 'ok'")


def encode_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid requests with the training vocabulary and count their unseen categories."""
    vocabulary = distinct_category_values(spark, data_dir)
    encoded = features.with_category_codes(_valid_requests(spark, data_dir), vocabulary)
    return encoded.select(
        "request_id", *(f"{name}_code" for name in CATEGORICAL), "unseen"
    )


ENCODED_REQUESTS_SQL = f"""
WITH {_PAYLOADS_CTE}, known AS ({VOCABULARY_SQL})
SELECT request_id,
    {", ".join(f"max(code) FILTER (feature = '{name}') AS {name}_code" for name in CATEGORICAL)},
    (6 - count(code))::INT AS unseen
FROM verdicts JOIN given USING (request_id)
LEFT JOIN known ON feature = lower(given.field) AND category = v
WHERE status = 'ok' GROUP BY request_id"""


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and valid scoring requests."""
    training_data = training_features(spark, data_dir)
    return features.compute_feature_drift(
        training_data, _valid_requests(spark, data_dir)
    )


FEATURE_DRIFT_SQL = f"""
WITH {_PAYLOADS_CTE},
seen AS (
    SELECT unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS v, 0 AS asked
    FROM ({TRAINING_FEATURES_SQL})
    UNION ALL SELECT lower(given.field), v, 1
    FROM verdicts JOIN given USING (request_id) WHERE status = 'ok'),
shares AS (
    SELECT feature, sum(asked) / nullif(sum(sum(asked)) OVER own, 0) AS p,
        sum(1 - asked) / nullif(sum(sum(1 - asked)) OVER own, 0) AS q
    FROM seen
    GROUP BY feature, if(feature IN {CATEGORICAL}, v, if(isfinite(v), floor(6 * ln(1 + v)), NULL))
    WINDOW own AS (PARTITION BY feature))
SELECT feature, sum(abs(p - q)) / 2 AS shift, sum(p * (q = 0)::INT) AS unseen_share
FROM shares GROUP BY feature"""
