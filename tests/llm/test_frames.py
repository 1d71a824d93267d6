from kerbside.functions.frames import create_local_dataframe
from kerbside.llm import frames
from tests.comparing import physical_plan, sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns


def test_deduplicate_keeps_one_row_per_id_and_drops_null_ids(spark):
    rows = [
        (1, "a", "x", "s"),
        (1, "a", "x", "s"),
        (2, None, "z", "s"),
        (2, "b", "y", None),
    ]
    docs = create_local_dataframe(
        spark, [*rows, (None, "c", "x", "s"), (3, None, None, None)], DOCUMENTS_SCHEMA
    )
    docs = with_conflicting_columns(docs)
    deduplicated = frames.deduplicate_by_id(docs, "doc_id", "text")
    assert deduplicated.columns == docs.columns
    assert [row[:4] for row in sorted_rows(deduplicated)] == [
        rows[0],
        rows[3],
        (3, None, None, None),
    ]


def test_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    sample = sorted_rows(frames.sample_by_id(spark.range(5000), "id", 100))
    assert len(sample) == 100 and max(sample)[0] > 4000
    assert (
        sorted_rows(frames.sample_by_id(spark.range(5000).repartition(7), "id", 100))
        == sample
    )
    assert frames.sample_by_id(spark.range(50), "id", 100).count() == 50


def test_filter_most_frequent_applies_single_count_threshold(spark):
    counts = create_local_dataframe(
        spark, enumerate([900, 40, 40, 2, 1, 1]), "item int, count long"
    )
    assert [
        frames.filter_most_frequent(counts, max_rows).count() for max_rows in (2, 5, 6)
    ] == [1, 4, 6]


def test_ids_are_broadcast_only_within_row_limit(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for max_rows, is_broadcast in ((10, True), (9, False)):
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_rows)
        unmatched = frames.filter_by_ids(spark.range(12), "id", spark.range(10), "anti")
        assert ("Broadcast" in physical_plan(unmatched)) == is_broadcast
        assert sorted_rows(unmatched) == [(10,), (11,)]


def test_skew_join_keeps_hot_key_distributed_above_broadcast_limit(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 3)
    skewed_df = spark.range(900, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined = frames.skew_join_counts(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert sorted_rows(joined) == sorted_rows(
        (key, 1 if key else 300) for (key,) in skewed_df.collect()
    )
    key_partitions = joined.selectExpr("key", "spark_partition_id()").collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) == 6
