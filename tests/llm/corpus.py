"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from kerbside.functions.frames import create_local_dataframe
from tests.comparing import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu sen da lo mi na shi".split(),
    "bb": "sch ber ung ach keit ver zu lich ö ein".split(),
    "cc": "eau ment é ier que ou tion elle ai le".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "İSTANBUL ẞ 𝒜𝒜 😀 a\u00a0b\x1fc\x00d",
    "é" * 300_000,
]


def generate_text(num_words: int, seed: object = 0, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return the text with randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = generate_text(1, rng.random())
    return " ".join(words)


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    common_names = ("id", "key", "count", "row", "size", "value", "a.b")
    return df.withColumns(
        {name: lit("clash") for name in (*common_names, *extra_names)}
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[0])


def write_documents(data_dir: Path, texts: list[str | None], **overrides: list) -> str:
    """Write the texts as a ``documents`` table in ``data_dir`` and return the directory path."""
    columns = {
        "text": texts,
        "lang": ["aa"] * len(texts),
        "source": ["s"] * len(texts),
    } | overrides
    string_arrays = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": pa.array(range(len(texts)), pa.int64())} | string_arrays
    )
    data_dir.mkdir(exist_ok=True)
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_table_sql(
    df: DataFrame, sql: str, data_dir: str, table: str = "documents"
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create(table)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())
