import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.errors import InputError
from kerbside.functions.frames import create_local_dataframe
from kerbside.llm import queries
from kerbside.llm.packing import assemble_sequences, best_fit, pack_pieces
from kerbside.llm.tokens import TOKEN_ID_DTYPE, tokenize, resolve_tokenizer_path
from tests.comparing import assert_same_rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    make_texts_df,
    with_conflicting_columns,
    write_documents,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def validated_sequence_lengths(packed, capacity):
    """Return each sequence's token count, asserting that it is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def make_pieces_df(spark, lengths):
    return create_local_dataframe(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20), strict=True):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads[bin_id] == best_load
        bin_loads[bin_id] += length


def test_packed_sequences_match_tokenizer_ids(spark, small_dir, tmp_path):
    extra_texts = ["it's <|endoftext|> e\u0301 \u0301 ΟΔΟΣ 12\u2003x"]
    extra_texts += ["a " * 2047, "a " * 2048, generate_text(9000)]
    texts = (
        [row["text"] for row in read_stored_rows(small_dir)]
        + EDGE_CASE_TEXTS[:-1]
        + extra_texts
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )

    packed = queries.packed_sequences(spark, write_documents(tmp_path, texts)).collect()

    assert_same_rows([row[:5] for row in packed], expected)
    sequence_lengths = validated_sequence_lengths(packed, 2048)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


def test_partial_bins_merge_hierarchically_regardless_of_partitioning(spark):
    lengths = random.Random(3).choices(range(1, 12), k=1500)
    pieces = with_conflicting_columns(
        make_pieces_df(spark, lengths), "item", "bin", "group", "offset"
    )
    packed = pack_pieces(pieces, 400, group_size=60, fan_in=3).collect()
    assert len(packed) == len(lengths)
    assert len(validated_sequence_lengths(packed, 400)) <= sum(lengths) / 400 + 4
    assert_same_rows(
        pack_pieces(pieces.repartition(5), 400, group_size=60, fan_in=3), packed
    )


def test_unmergeable_bins_become_separate_sequences(spark):
    packed = pack_pieces(
        make_pieces_df(spark, [6] * 300), 10, group_size=20, fan_in=4
    ).collect()
    assert validated_sequence_lengths(packed, 10) == [6] * 300


def test_assembled_sequences_decode_to_original_documents(spark):
    texts = [generate_text(num_words, num_words) for num_words in range(1, 90, 7)]
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    packed = pack_pieces(
        tokenize(make_texts_df(spark, texts), tokenizer_path, 64, end_id=50256), 64
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    token_ids = defaultdict(list)
    for row in packed.orderBy("piece").collect():
        sequence = sequences[row.sequence_id]
        assert row.offset in sequence.boundaries
        token_ids[row.doc_id] += np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)[
            row.offset :
        ][: row.length].tolist()
    assert (
        Tokenizer.from_file(tokenizer_path).decode_batch(
            [token_ids[doc_id] for doc_id in range(len(texts))]
        )
        == texts
    )


def test_manifest_handles_duplicates_null_ids_and_empty_tables(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    docs = with_conflicting_columns(docs, "length", "piece", "ids")
    assert sorted_rows(
        queries.build_packing_manifest(docs).select("doc_id", "length")
    ) == [(1, 2), (2, 1)]
    assert queries.build_packing_manifest(docs.limit(0)).count() == 0


def test_invalid_piece_lengths_raise_input_error(spark):
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(make_pieces_df(spark, [0, 5, 11, None]), 10)
