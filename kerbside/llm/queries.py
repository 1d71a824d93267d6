"""Queries that run each corpus operator with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    greatest,
    sha2,
    size,
    transform,
)

from kerbside.functions.frames import create_local_dataframe
from kerbside.llm import quality, secret_scan
from kerbside.llm.exact_dedup import find_exact_duplicates
from kerbside.llm.frames import deduplicate_by_id, text_or_empty
from kerbside.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from kerbside.llm.language import fit_language_models, identify_language
from kerbside.llm.license_notices import FAMILY_NAMES, NOTICE_TEMPLATES
from kerbside.llm.licenses import scan_licenses
from kerbside.llm.mixing import balanced_marginals, plan_mixture
from kerbside.llm.packing import pack_pieces
from kerbside.llm.tokens import tokenize, resolve_tokenizer_path
from kerbside.llm.toxicity import fit_toxicity_model, score_toxicity
from kerbside.llm.url_filter import compile_rules, filter_urls
from kerbside.sources.tables import read_table

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
MIXTURE_TOKEN_SHARE = 0.7
TOXICITY_THRESHOLD = 0.3


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block decision and the matching rule for each page."""
    index = compile_rules(
        create_local_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, index).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's placement, with a checksum instead of its token ids."""
    pieces = tokenize_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(pieces, SEQUENCE_LENGTH)


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of token ids. This tokenizer drops whitespace."""
    path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    return tokenize(docs, path, SEQUENCE_LENGTH, END_OF_DOCUMENT, word_by_word=True)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_manifest(_read_document_texts(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    docs = deduplicate_by_id(_read_document_texts(spark, data_dir), "doc_id", "text")
    digests = docs.select(
        "doc_id", sha2(text_or_empty("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    docs = _read_document_texts(spark, data_dir)
    model = secret_scan.fit_randomness_model(secret_scan.generate_training_tokens(docs))
    known_kinds = [pattern.kind for pattern in secret_scan.KNOWN_SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a balanced mixture."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mixture(docs, balanced_marginals(), MIXTURE_TOKEN_SHARE)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with four-word shingle Jaccard similarity >= 0.85."""
    return find_near_duplicate_groups(
        _read_document_texts(spark, data_dir), SimilarityConfig(width=4, threshold=0.85)
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 1) + 1), lambda i: array_to_string(w[i:i + 3], ' '))
    ) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b
        ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence family names and notices detected in each document."""
    family_matches = F.filter(
        "licenses", lambda match: match["template"] < len(FAMILY_NAMES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scan_licenses(
        _read_document_texts(spark, data_dir), (*FAMILY_NAMES, *NOTICE_TEMPLATES)
    ).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, and flags for failing a content rule and passing all rules."""
    docs = _read_document_texts(spark, data_dir)
    steps = quality.plan_cascade(docs, measured=True)
    evaluated = quality.apply_cascade(
        quality.with_text_metrics(docs), steps, measured=True
    )
    text = quality.Text.in_column("text", measured=True)
    fails_content = greatest(*(rule.fails(text) for rule in quality.CONTENT_RULES))
    return evaluated.select(
        "doc_id", *quality.METRIC_NAMES, fails_content.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    models = fit_language_models(docs.filter(~is_held_out))
    return identify_language(docs.select("doc_id", "text"), models).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
