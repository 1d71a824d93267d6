"""Pipeline that turns raw documents into packed training sequences using :mod:`kerbside.llm`.

Each stage consumes the full output of the previous one. All stages but the last return a subset of
their input rows unchanged, including any extra columns. Every stage drops rows with a null
``doc_id``, deduplicates by id, reads texts untruncated, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from kerbside.llm.exact_dedup import drop_exact_duplicates
from kerbside.llm.frames import deduplicate_by_id
from kerbside.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from kerbside.llm.language import fit_language_models, identify_language
from kerbside.llm.mixing import balanced_marginals, sample_mixture
from kerbside.llm.queries import MIXTURE_TOKEN_SHARE, build_packing_manifest
from kerbside.runtime import unique_shared_path, write_table
from kerbside.sources.files import join_path
from kerbside.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labelled in ``lang``."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    classified_df = identify_language(
        docs.select(struct("*").alias("row"), "text"), fit_language_models(docs)
    )
    return classified_df.filter(~col("rejected")).select("row.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the highest ``doc_id``. Null texts are treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster, and all texts with no words."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def draw_balanced_mixture(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample to balance source, language and topic. A null source or language is its own group."""
    return sample_mixture(docs, balanced_marginals(), MIXTURE_TOKEN_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null texts are treated as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("source_mixing", draw_balanced_mixture),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each output to shared storage."""
    output_dir = unique_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), join_path(output_dir, name))
    return docs
