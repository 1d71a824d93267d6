"""Join streaming quote requests with their route responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.operators.partners import partners_by_id
from kerbside.operators.routes import timely_responses, with_route_metrics
from kerbside.runtime import scratch_folder, write_table
from kerbside.schemas import QUOTE_REQUESTS, ROUTE_RESPONSES
from kerbside.sources.files import join_path
from kerbside.streaming.base import DRAIN, BatchTable, Pace, for_each_batch, read_files
from kerbside.streaming.history import History, bucket_of_id


def _matches_table(spark: SparkSession, output: str) -> BatchTable:
    schema = StructType.fromDDL(
        "response_id long, quote_id long, wait_seconds double,"
        " distance_miles double, duration_minutes double"
    )
    return BatchTable(spark, join_path(output, "matches"), schema)


def follow_and_match(
    spark: SparkSession, quotes: str, responses: str, output: str, pace: Pace = DRAIN
) -> list[StreamingQuery]:
    """Append responses fetched within ten minutes of their request to ``<output>/matches``.

    Both streams are persisted without their large columns. A match is written by the micro-batch
    that completes the pair, regardless of arrival order or how late the second record arrives.
    """
    requests_df = read_files(spark, quotes, QUOTE_REQUESTS, pace).filter(
        "requested_at IS NOT NULL"
    )
    responses_df = read_files(spark, responses, ROUTE_RESPONSES, pace).filter(
        "fetched_at IS NOT NULL"
    )
    events = (
        requests_df.select("quote_id", "requested_at")
        .unionByName(with_route_metrics(responses_df), allowMissingColumns=True)
        .filter("quote_id IS NOT NULL")
    )
    is_request = col("requested_at").isNotNull()
    bucket = bucket_of_id("quote_id")
    event_history = History(spark, join_path(output, "arrivals"), events.schema, bucket)
    matches = _matches_table(spark, output)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark, "arrivals") as temp_dir:
            new_events = write_table(batch_df, temp_dir)
            candidates = event_history.read(
                event_history.append(new_events, batch_id), before=batch_id
            )
            prior_events = partners_by_id(candidates, new_events, "quote_id")
            all_requests = new_events.unionByName(prior_events).filter(is_request)
            new_response_matches = timely_responses(
                all_requests, new_events.filter(~is_request)
            )
            prior_response_matches = timely_responses(
                new_events.filter(is_request), prior_events.filter(~is_request)
            )
            matches.write(
                new_response_matches.unionByName(prior_response_matches), batch_id
            )

    return for_each_batch(events, match_batch, join_path(output, "_progress"), pace)


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    return _matches_table(spark, output).read()
