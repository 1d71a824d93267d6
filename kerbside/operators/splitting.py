"""Reproducible random splitting of examples into train, validation and test sets, and folds.

Each example is hashed into one of ``NUM_BUCKETS`` buckets, and each split or fold is a fixed set of
buckets. The assignment depends only on the seed and the multiset of rows, not on row order or
partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, pmod, sequence, when

from kerbside.functions.numbers import row_hash

SEED = 42
NUM_BUCKETS = 3000

# 20% for the test set, and 10% of the remainder for validation.
TEST_BUCKETS = range(0, 600)
VALIDATION_BUCKETS = range(600, 840)
TRAIN_BUCKETS = range(840, NUM_BUCKETS)
NON_TEST_BUCKETS = range(600, NUM_BUCKETS)

# A backtest is evaluated on a separate file, so it only holds out 10% for validation.
BACKTEST_VALIDATION_BUCKETS = range(0, 300)
BACKTEST_TRAIN_BUCKETS = range(300, NUM_BUCKETS)

_COPIES_PER_CHUNK = 1000


def with_split_buckets(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``lot`` column with each row's split bucket.

    Hashing only the values would put all duplicates of a row in the same split, so a heavily
    duplicated row would skew the split ratios. Instead, duplicates are counted and numbered, and
    the copy number is included in the hash. Large groups are exploded in chunks that are
    repartitioned across the cluster.
    """
    columns = examples.columns
    groups = examples.groupBy(*columns).agg(count("*").alias("_copies"))
    copies = col("_copies")
    chunk_start = col("_first")
    small_groups = groups.filter(copies <= _COPIES_PER_CHUNK).withColumn(
        "_first", lit(1).cast("long")
    )
    large_groups = (
        groups.filter(copies > _COPIES_PER_CHUNK)
        .withColumn(
            "_start", explode(_long_sequence(lit(1), copies, _COPIES_PER_CHUNK**2))
        )
        .withColumn("_end", least(col("_start") + (_COPIES_PER_CHUNK**2 - 1), copies))
        .withColumn(
            "_first",
            explode(_long_sequence(col("_start"), col("_end"), _COPIES_PER_CHUNK)),
        )
        .drop("_start", "_end")
        .repartition(
            int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    )
    copy_numbers = sequence(
        chunk_start, least(chunk_start + (_COPIES_PER_CHUNK - 1), copies)
    )
    bucket = pmod(row_hash([*columns, "_copy"], seed), lit(NUM_BUCKETS)).cast("int")
    return (
        small_groups.unionByName(large_groups)
        .withColumn("_copy", explode(copy_numbers))
        .select(*columns, bucket.alias("lot"))
    )


def _long_sequence(start: Column, end: Column, step: int) -> Column:
    return sequence(start.cast("long"), end, lit(step).cast("long"))


def in_bucket_range(buckets: range) -> Column:
    """Return whether the row's bucket is in the given contiguous range."""
    return col("lot").between(buckets.start, buckets.stop - 1)


def split_name() -> Column:
    """Map the row's bucket to 'train', 'validation' or 'test'."""
    return (
        when(in_bucket_range(TEST_BUCKETS), "test")
        .when(in_bucket_range(VALIDATION_BUCKETS), "validation")
        .otherwise("train")
    )


def make_folds(buckets: range, num_folds: int) -> list[tuple[tuple[int, ...], range]]:
    """Return the training and holdout buckets for each of ``num_folds`` equal folds."""
    holdouts = [buckets[fold::num_folds] for fold in range(num_folds)]
    return [
        (tuple(bucket for bucket in buckets if bucket not in holdout), holdout)
        for holdout in holdouts
    ]
