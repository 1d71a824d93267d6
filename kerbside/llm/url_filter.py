"""URL allowlists and blocklists, stored as sorted arrays of 64-bit hashes.

Spark hash-partitions the rules into sorted segment files. Tasks memory-map these files, so workers
on the same node share a single off-heap copy. Each URL is expanded into all rules that could match
it, which are looked up with one vectorised binary search per batch. Every hit is verified against
the stored rule text, so hash collisions never affect a verdict.
"""

import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    octet_length,
    pmod,
    sort_array,
    translate,
    xxhash64,
)

from kerbside.errors import InputError
from kerbside.llm.batches import annotate_texts, concatenate_ranges
from kerbside.runtime import unique_shared_path, scratch_folder
from kerbside.sources.files import join_path, qualify_path, write_bytes

VERDICTS = ("allow", "block")
SEGMENT_BYTES = 64 << 20

_SPARK_HASH_SEED = 42
_ENTRY_BYTES = 16
_PROBE_BATCH_SIZE = 100_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_LOWER = str.maketrans(_UPPER, _UPPER.lower())
_HOST_AND_PATH_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)")


@dataclass(frozen=True)
class RuleIndex:
    """The segment paths of a compiled rule list and the metadata needed to build lookup keys."""

    segments: tuple[str, ...]
    path_lengths: tuple[int, ...]
    longest_host: int
    key_mask: int


def compile_rules(
    rules: DataFrame,
    output_dir: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    key_mask: int = -1,
) -> RuleIndex:
    """Compile rows of ``host``, ``path`` and ``verdict`` into segment files on shared storage.

    Rules without a host are ignored, and rules without a path match every path. If a rule has both
    verdicts, block takes precedence. Segments are written one at a time, so memory use is about
    ``segment_bytes`` regardless of list size. ``key_mask`` selects which hash bits are used.
    """
    spark = rules.sparkSession
    host = translate("host", _UPPER, _UPPER.lower())
    path = coalesce("path", lit(""))
    rules = rules.filter(F.length("host") > 0)
    is_valid_verdict = coalesce(col("verdict").isin(*VERDICTS), lit(False))
    total_bytes, path_lengths, max_host_length, num_invalid = rules.agg(
        F.sum(octet_length(concat(host, path)) + _ENTRY_BYTES),
        sort_array(collect_set(F.length(path))),
        F.max(F.length(host)),
        count_if(~is_valid_verdict | host.contains("/") | path.rlike("^[^/]")),
    ).first()
    if num_invalid:
        raise InputError(
            f"{num_invalid} URL rules are not a host, a path from / and allow or block"
        )
    num_segments = math.ceil((total_bytes or 0) / segment_bytes)
    entries = (
        rules.groupBy(concat(host, path).alias("rule"))
        .agg(bool_or(col("verdict") == "block").alias("blocks"))
        .withColumn("key", xxhash64("rule").bitwiseAND(key_mask))
        .withColumn("segment", pmod("key", lit(max(num_segments, 1))))
    )
    output_dir = (
        qualify_path(spark, output_dir)
        if output_dir
        else unique_shared_path(spark, "url-rules")
    )
    segment_paths = tuple(
        join_path(output_dir, f"rules-{uuid.uuid4().hex}.arrow")
        for _ in range(num_segments)
    )
    with scratch_folder(spark, "url-entries") as staging_dir:
        entries.write.parquet(staging_dir, "append", "segment")
        staged_entries = spark.read.schema(entries.schema).parquet(staging_dir)
        for segment_id, segment_path in enumerate(segment_paths):
            segment = (
                staged_entries.filter(col("segment") == segment_id)
                .drop("segment")
                .orderBy("key")
            )
            write_bytes(spark, segment_path, _serialize_segment(segment.toArrow()))
    return RuleIndex(segment_paths, tuple(path_lengths), max_host_length or 0, key_mask)


def filter_urls(
    pages: DataFrame, index: RuleIndex, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` and the ``verdict`` to each row.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence; ties go to block rules, then to the lexicographically greatest
    rule. If no rule matches, the verdict is ``default``. This includes null or empty URLs and those
    without ``://``, which get an empty host and path. There is no limit on URL length.
    """
    for segment_path in index.segments:
        pages.sparkSession.sparkContext.addFile(segment_path)

    def classify_batch(urls: pa.Array) -> dict:
        hosts, paths = zip(*map(_parse_host_and_path, urls.to_pylist()))
        candidates = (
            (row, rule)
            for row, url_parts in enumerate(zip(hosts, paths))
            for rule in _iter_candidate_rules(*url_parts, index)
        )
        best_matches = [(0, False, None)] * len(urls)
        for batch in batched(candidates, _PROBE_BATCH_SIZE):
            for position, is_blocked in _look_up_rules(
                [rule for _, rule in batch], index
            ):
                row, rule = batch[position]
                best_matches[row] = max(
                    best_matches[row], (len(rule), is_blocked, rule)
                )
        return {
            "host": hosts,
            "path": paths,
            "rule": [rule for _, _, rule in best_matches],
            "verdict": [
                VERDICTS[is_blocked] if rule else default
                for _, is_blocked, rule in best_matches
            ],
        }

    return annotate_texts(
        pages,
        url_col,
        classify_batch,
        "host string, path string, rule string, verdict string",
    )


def _serialize_segment(segment: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, segment.schema) as writer:
        columns = [column.combine_chunks() for column in segment.columns]
        writer.write_batch(pa.record_batch(columns, schema=segment.schema))
    return sink.getvalue().to_pybytes()


def _parse_host_and_path(url: str) -> tuple[str, str]:
    match = _HOST_AND_PATH_PATTERN.search(url)
    return (match[1].translate(_TO_LOWER), match[2]) if match else ("", "")


def _iter_candidate_rules(host: str, path: str, index: RuleIndex) -> Iterator[str]:
    """Yield each domain suffix of the host joined to each path prefix of an indexed length."""
    labels = f".{host}"[-index.longest_host - 1 :].split(".")[1:]
    path_prefixes = [
        path[:length] for length in index.path_lengths if length <= len(path)
    ]
    for start in range(len(labels)):
        domain = ".".join(labels[start:])
        yield from (domain + prefix for prefix in path_prefixes)


def _look_up_rules(
    candidates: list[str], index: RuleIndex
) -> Iterator[tuple[int, bool]]:
    """Yield ``(position, is_blocked)`` for each candidate that matches a stored rule."""
    hashes = (
        xxhash.xxh64_intdigest(candidate.encode(), _SPARK_HASH_SEED)
        for candidate in candidates
    )
    keys = (
        np.fromiter(hashes, np.uint64, len(candidates)).view(np.int64) & index.key_mask
    )
    candidate_texts = pa.array(candidates, pa.string())
    for segment_id, segment_path in enumerate(index.segments):
        with pa.memory_map(
            SparkFiles.get(segment_path.rpartition("/")[2])
        ) as mapped_file:
            segment = pa.ipc.open_file(mapped_file).get_batch(0)
            stored_keys = segment["key"].to_numpy()
            candidate_indices = np.flatnonzero(keys % len(index.segments) == segment_id)
            hit_starts = np.searchsorted(stored_keys, keys[candidate_indices], "left")
            hit_counts = (
                np.searchsorted(stored_keys, keys[candidate_indices], "right")
                - hit_starts
            )
            candidate_indices, hits = np.repeat(
                candidate_indices, hit_counts
            ), segment.take(concatenate_ranges(hit_starts, hit_counts))
            is_match = pc.equal(hits["rule"], candidate_texts.take(candidate_indices))
            positions = pa.array(candidate_indices).filter(is_match).to_pylist()
            yield from zip(positions, hits["blocks"].filter(is_match).to_pylist())
