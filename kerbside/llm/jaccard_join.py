"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. *Prefilter.* A document with too many shingles unique to it cannot match any other. This prunes
   most documents after shuffling only a fifth of their shingles and none of their text.
2. *Deduplicate.* Documents with identical sets form an equivalence *class*, keyed by its lowest id.
3. *Build prefixes.* Each class uses its rarest shingles as its prefix, which keeps widely shared
   passages out of the inverted index. Matching classes always share a prefix token.
4. *Tile.* Each posting list is assigned to its lowest class id, the *leader*; its members are the
   *followers*. Near-duplicates share most of their lists, so they fall under one or two leaders.
   Large follower groups are split into chunks, and each pair of chunks is a tile of bounded size.
   If only components are needed, followers that match the leader are marked *settled* and are not
   compared with each other, so a dense cluster takes linear work.
5. *Join.* :mod:`kerbside.llm.set_relations` finds each matching pair, or *link*, in exactly one
   tile. When computing components, a tile emits one row per class instead of one per pair.

Shingles are compared by 64-bit hashes and whole sets by 128-bit ones; nothing else is approximate.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kerbside.errors import ConfigurationError
from kerbside.llm.batches import configure_text_processing, split_batches
from kerbside.llm.components import connected_components
from kerbside.llm.frames import (
    broadcast_if_small,
    filter_by_ids,
    skew_join_counts,
    deduplicate_by_id,
    shuffles_released,
    text_or_empty,
)
from kerbside.llm.set_relations import Tile, compute_linked_overlaps
from kerbside.llm.shingles import to_arrow_list_array, iter_shingle_sets
from kerbside.runtime import checkpoint, scratch_folder, write_table
from kerbside.sources.files import join_path

# The prefilter extends the standard prefix by one shingle for every this many in the set.
_PREFILTER_MARGIN = 20
# Shingles in fewer classes than this count as rare.
_COMMON_TOKEN_THRESHOLD = 16
_PREFERRED_PER_PREFIX = 1.5
# Each set counts as at least this many tokens, which bounds the number of sets per chunk.
_MIN_SET_WEIGHT = 512


class SimilarityConfig(NamedTuple):
    """Documents match if their ``width``-word shingles have Jaccard similarity >= ``threshold``.

    Each chunk holds about ``chunk_tokens`` shingles, which bounds task memory without affecting
    the results.
    """

    width: int = 5
    threshold: float = 0.8
    chunk_tokens: int = 400_000

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


class _TiledCorpus(NamedTuple):
    sizes: DataFrame
    classes: DataFrame
    settled: DataFrame
    tiles: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document: integer id, ``n_shingles``, ``component_id`` and ``n_links``.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle width yields one shingle; a null or empty text yields none and matches nothing.
    ``component_id`` is the lowest id in the connected component, and ``n_links`` counts direct
    matches, including exact duplicates. The threshold is inclusive. Rows with a null id are
    dropped, duplicate ids count once, and empty input returns no rows.

    Counting requires evaluating every matching pair. With ``count_links=False``, ``n_links`` is
    omitted and the same components are found with less work.
    """

    def summarise(
        ids: np.ndarray, copies: np.ndarray, _: np.ndarray, overlaps: np.ndarray
    ) -> dict:
        adjacency = (overlaps > 0) | (overlaps.T > 0)
        has_link = adjacency.any(axis=1)
        roots = ids[_find_component_roots(adjacency)]
        link_counts = adjacency @ copies
        return {
            "class_id": ids[has_link],
            "root": roots[has_link],
            "links": link_counts[has_link],
        }

    with _tile_corpus(
        docs, similarity, id_col, text_col, all_links=count_links
    ) as tiled:
        schema = "class_id long, root long, links long"
        tile_summaries = checkpoint(
            _join_tiles(tiled.tiles, similarity, summarise, schema)
        )
    edges = tile_summaries.select("class_id", "root").union(tiled.settled)
    roots = connected_components(edges).toDF("class_id", "root")
    class_stats = (
        tile_summaries.drop("root")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("class_id")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    )
    members = tiled.classes.join(
        broadcast_if_small(checkpoint(class_stats)), "class_id", "left"
    )
    groups = tiled.sizes.join(members, "id", "left").select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("root", "class_id", "id").alias("component_id"),
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def find_near_duplicate_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return matching pairs as ``left_id`` < ``right_id`` with their ``jaccard`` similarity.

    These are the edges behind :func:`find_near_duplicate_groups`. Among documents with identical
    shingle sets, the lowest id is the representative, and each of the others is paired with it
    once, with a ``jaccard`` of 1. All remaining pairs are between representatives.
    """

    def to_pairs(
        ids: np.ndarray, _: np.ndarray, sizes: np.ndarray, overlaps: np.ndarray
    ) -> dict:
        left, right = np.nonzero(overlaps)
        intersection_sizes = overlaps[left, right]
        return {
            "left_id": np.minimum(ids[left], ids[right]),
            "right_id": np.maximum(ids[left], ids[right]),
            "jaccard": intersection_sizes
            / (sizes[left] + sizes[right] - intersection_sizes),
        }

    with _tile_corpus(docs, similarity, id_col, text_col, all_links=True) as tiled:
        schema = "left_id long, right_id long, jaccard double"
        pairs = checkpoint(_join_tiles(tiled.tiles, similarity, to_pairs, schema))
    return pairs.union(
        tiled.classes.filter("id != class_id").select("class_id", "id", lit(1.0))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the lowest id in each :func:`find_near_duplicate_groups` group."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    groups = find_near_duplicate_groups(
        docs, similarity, id_col, text_col, count_links=False
    )
    duplicates = groups.filter(col(id_col) != col("component_id"))
    return filter_by_ids(docs, id_col, duplicates.select(id_col), "anti")


@contextmanager
def _tile_corpus(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_col: str,
    text_col: str,
    all_links: bool,
) -> Iterator[_TiledCorpus]:
    """Run steps 1-4 of the join. The tiles are only readable inside the ``with`` block."""
    if similarity.width < 1 or not 0 < similarity.ratio <= 1:
        raise ConfigurationError(
            "shingles need a word or more, and a threshold above 0 up to 1"
        )
    spark, ratio = docs.sparkSession, similarity.ratio
    configure_text_processing(spark)
    texts = deduplicate_by_id(docs.select(id_col, text_col), id_col, text_col).select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    with shuffles_released(spark), scratch_folder(spark, "screen") as folder:
        hash_prefixes = write_table(
            _shingle_texts(texts, similarity, whole=False), folder
        )
        sizes = checkpoint(hash_prefixes.select("id", "size"))
        candidates = filter_by_ids(
            texts, "id", _prefilter_candidates(hash_prefixes, ratio), "semi"
        )
    with shuffles_released(spark), scratch_folder(spark, "sets") as folder:
        sets = write_table(
            _shingle_texts(candidates, similarity, whole=True),
            join_path(folder, "sets"),
        )
        classes = checkpoint(_assign_equivalence_classes(sets))
        representatives = checkpoint(
            classes.filter("id = class_id").select("id", "copies")
        )
        sets = sets.join(broadcast_if_small(representatives), "id").select(
            "id", "copies", "size", "tokens"
        )
        counts = write_table(
            _count_token_frequencies(sets, ratio), join_path(folder, "frequencies")
        )
        prefixes = write_table(
            _build_prefixes(sets, counts, ratio), join_path(folder, "prefixes")
        )
        followers = _followers(prefixes)
        if not all_links:
            followers = _compare_with_leaders(followers, sets, similarity)
        settled = followers.filter("settled").select("id", "leader")
        yield _TiledCorpus(
            sizes, classes, settled, _build_tiles(followers, sets, prefixes, similarity)
        )


def _shingle_texts(
    texts: DataFrame, similarity: SimilarityConfig, whole: bool
) -> DataFrame:
    """Return each text's whole shingle set or prefilter prefix, plus set size and fingerprint."""
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def take_prefix(tokens: np.ndarray) -> np.ndarray:
        size = len(tokens)
        return tokens[
            : size * (denominator - numerator) // denominator
            + 1
            + size // _PREFILTER_MARGIN
        ]

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = list(iter_shingle_sets(batch["text"], similarity.width))
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": [len(tokens) for tokens in sets],
                    "high": digests[0::2],
                    "low": digests[1::2],
                    "tokens": to_arrow_list_array(
                        sets if whole else [take_prefix(tokens) for tokens in sets]
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches, "id long, size long, high long, low long, tokens array<long>"
    )


def _max_missing_tokens(ratio: Fraction) -> Column:
    """Return the maximum number of a set's tokens that can be missing from a matching set."""
    return expr(f"size * {ratio.denominator - ratio.numerator} div {ratio.denominator}")


def _prefilter_candidates(hash_prefixes: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the ids of documents that could match another document.

    A hash prefix holds a set's smallest hashes: as many as a matching set can lack, plus k. The
    first k shared tokens of two matching sets then appear in both prefixes, using the smaller set's
    k. A candidate therefore needs at least that many prefix tokens that occur in another prefix.
    """
    singleton_counts = (
        hash_prefixes.select("id", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("id").alias("id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(count("*").alias("private"))
    )
    min_overlap = 1 + floor(
        (col("size") - _max_missing_tokens(ratio)) / _PREFILTER_MARGIN
    )
    singleton_limits = hash_prefixes.select(
        "id", (F.size("tokens") - min_overlap).alias("spare")
    )
    return (
        singleton_limits.join(singleton_counts, "id", "left")
        .filter("coalesce(private, 0) <= spare")
        .select("id")
    )


def _assign_equivalence_classes(sets: DataFrame) -> DataFrame:
    """Group documents by fingerprint, assigning each a ``class_id`` and class size (``copies``)."""
    fingerprints = sets.select("id", "high", "low")
    class_counts = fingerprints.groupBy("high", "low").agg(
        F.min("id").alias("class_id"), count("*").alias("count")
    )
    joined = skew_join_counts(fingerprints, checkpoint(class_counts), ["high", "low"])
    return joined.select("id", "class_id", col("count").alias("copies"))


def _count_token_frequencies(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Count the classes containing each common or preferred token."""
    counts = sets.select(explode("tokens").alias("token")).groupBy("token").count()
    return counts.filter(
        (col("count") >= _COMMON_TOKEN_THRESHOLD) | _is_preferred(ratio)
    )


def _is_preferred(ratio: Fraction) -> Column:
    """Check whether a token is in the preferred hash range, which is sized to fill most prefixes."""
    return col("token") < (_PREFERRED_PER_PREFIX * float(1 - ratio) - 0.5) * 2**64


def _build_prefixes(
    sets: DataFrame, frequencies: DataFrame, ratio: Fraction
) -> DataFrame:
    """Build each set's prefix under a global token ordering.

    Preferred rare tokens come first, by frequency, which excludes those that unrelated sets share
    by chance. The other rare tokens follow by hash, so their frequencies need not be joined back.
    Common tokens come last, by frequency.
    """
    postings = sets.select("id", explode("tokens").alias("token"))
    is_common = col("count") >= _COMMON_TOKEN_THRESHOLD

    def sort_by_frequency(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("count", "token"))))[
            "token"
        ]

    ranked = (
        skew_join_counts(postings, frequencies.filter(is_common), "token")
        .union(
            postings.filter(_is_preferred(ratio)).join(
                frequencies.filter(~is_common), "token"
            )
        )
        .repartition("id")
        .groupBy("id")
        .agg(
            sort_by_frequency(~is_common).alias("first"),
            sort_by_frequency(is_common).alias("last"),
        )
    )
    ordered = concat("first", array_except("tokens", concat("first", "last")), "last")
    prefix = F.slice(
        coalesce(ordered, "tokens"), 1, (_max_missing_tokens(ratio) + 1).cast("int")
    )
    return sets.join(ranked, "id", "left").select("id", "size", prefix.alias("prefix"))


def _followers(prefixes: DataFrame) -> DataFrame:
    """Return one row per set and posting list leader, with the prefix positions the leader owns."""
    postings = prefixes.select(
        "id", "size", posexplode("prefix").alias("position", "token")
    )
    leaders = postings.groupBy("token").agg(
        F.min("id").alias("leader"), count("*").alias("count")
    )
    return checkpoint(
        skew_join_counts(postings, checkpoint(leaders.filter("count > 1")), "token")
        .groupBy("leader", "id", "size")
        .agg(collect_list("position").alias("owned"), lit(False).alias("settled"))
    )


def _count_chunks(followers: DataFrame, chunk_tokens: int) -> DataFrame:
    """Count the chunks each leader needs for unsettled followers (``open``) and in ``total``."""
    weight = least(greatest("size", lit(_MIN_SET_WEIGHT)), lit(chunk_tokens))
    open_chunks, settled_chunks = (
        ceil(zeroifnull(F.sum(when(col("settled") == settled, weight))) / chunk_tokens)
        for settled in (False, True)
    )
    counts = open_chunks.alias("open"), (open_chunks + settled_chunks).alias("total")
    return checkpoint(followers.groupBy("leader").agg(*counts))


def _compare_with_leaders(
    followers: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """In multi-chunk groups, mark followers that match their leader as ``settled``.

    The leader's set is replicated once per chunk.
    """
    large_groups = _count_chunks(followers, similarity.chunk_tokens).filter("total > 1")
    if large_groups.isEmpty():
        return followers
    large_groups = broadcast_if_small(large_groups)
    leaders = sets.join(large_groups, col("id") == col("leader")).select(
        "leader",
        col("tokens").alias("led"),
        expr("explode(sequence(0, total - 1)) AS chunk"),
    )
    chunk = pmod(xxhash64("id"), col("total")).alias("chunk")
    members = checkpoint(
        followers.join(large_groups, "leader").select("leader", "id", chunk)
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    overlap = F.size(array_intersect("tokens", "led")).cast("long")
    matches = (
        sets.join(broadcast_if_small(members), "id")
        .join(leaders, ["leader", "chunk"])
        .filter(
            overlap * (numerator + denominator)
            >= (col("size") + F.size("led")) * numerator
        )
        .select("leader", "id", lit(True).alias("settled"))
    )
    flagged = followers.drop("settled").join(matches, ["leader", "id"], "left")
    return checkpoint(flagged.fillna(False))


def _build_tiles(
    followers: DataFrame,
    sets: DataFrame,
    prefixes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Replicate each set to every tile that needs it. A leader's open chunks are numbered first."""
    chunk_counts = _count_chunks(followers, similarity.chunk_tokens).filter("open > 0")
    chunk_expr = (
        "if(settled, open + pmod(xxhash64(id), total - open), pmod(xxhash64(id), open))"
    )
    return (
        followers.drop("size")
        .join(broadcast_if_small(chunk_counts), "leader")
        .join(prefixes.drop("size"), "id")
        .join(sets, "id")
        .withColumn("chunk", expr(chunk_expr))
        .withColumn("other", expr("explode(sequence(0, if(settled, open, total) - 1))"))
        .select(
            "leader",
            least("chunk", "other").alias("low_chunk"),
            greatest("chunk", "other").alias("high_chunk"),
            signum(col("chunk") - col("other")).cast("int").alias("side"),
            *("id", "copies", "size", "tokens", "prefix", "owned"),
        )
    )


def _join_tiles(
    tiles: DataFrame,
    similarity: SimilarityConfig,
    build_output: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Join each tile and pass its ids, copy counts, sizes and overlaps to ``build_output``."""

    def join_tile(rows: pa.Table) -> pa.Table:
        (rows,) = rows.sort_by("size").combine_chunks().to_batches()
        tile = Tile(
            rows["tokens"], rows["prefix"], rows["owned"], rows["side"].to_numpy()
        )
        overlaps = compute_linked_overlaps(tile, similarity.ratio)
        columns = (rows[name].to_numpy() for name in ("id", "copies", "size"))
        return pa.table(build_output(*columns, overlaps))

    return tiles.groupBy("leader", "low_chunk", "high_chunk").applyInArrow(
        join_tile, schema
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(roots)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
