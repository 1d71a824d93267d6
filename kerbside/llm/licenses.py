"""Detect licence text using templates with optional and variable regions.

Each batch's words are dictionary-encoded, so vectorized operations can find the few positions
where a template's literal prefix matches. Its automaton runs only at those candidate positions.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbside.llm.batches import (
    TokenizedTexts,
    annotate_texts,
    replace_punctuation_with_spaces,
    split_words,
)
from kerbside.llm.license_notices import FAMILY_NAMES, NOTICE_TEMPLATES
from kerbside.llm.license_templates import Automaton, TemplateMatcher

_SCAN_SCHEMA = (
    "n_words long, license_score double, "
    "licenses array<struct<start: long, end: long, template: int, label: string>>"
)
_SCORE_HALF_LIFE_WORDS = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = (*FAMILY_NAMES, *NOTICE_TEMPLATES),
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, the matched ``licenses`` and a ``license_score`` to each row.

    Words are runs of digits, ASCII letters and non-ASCII characters. Every match of a (label,
    markup) template in the full text is listed, including overlaps, sorted by zero-based start
    word, exclusive end word, template index and label. The score is 0 without a match and
    approaches 1 as the longest match grows. Null or empty text has no words.
    """
    labels = [label for label, _ in templates]
    automata = [Automaton.compile(markup) for _, markup in templates]
    prefixes = [automaton.opening() for automaton in automata]

    def scan_batch(texts: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(replace_punctuation_with_spaces(texts)))

        def word_at(position: int) -> str:
            return words.vocabulary[words.codes[position]].as_py()

        matches = [[] for _ in range(len(texts))]
        for index, starts in enumerate(_find_prefix_matches(words, prefixes)):
            for row, row_starts in groupby(starts.tolist(), words.rows.item):
                offset, stop = words.offsets[row : row + 2].tolist()
                matcher = TemplateMatcher(automata[index], word_at, offset, stop)
                for start in row_starts:
                    if (end := matcher.longest_match(start)) is not None:
                        matches[row].append(
                            (start - offset, end - offset, index, labels[index])
                        )
        longest = [
            max((end - start for start, end, *_ in spans), default=0)
            for spans in matches
        ]
        return {
            "n_words": np.diff(words.offsets),
            "license_score": 1 - 0.5 ** (np.array(longest) / _SCORE_HALF_LIFE_WORDS),
            "licenses": [sorted(spans) for spans in matches],
        }

    return annotate_texts(docs, text_col, scan_batch, _SCAN_SCHEMA)


def _find_prefix_matches(
    words: TokenizedTexts, prefixes: list[list[set[str]]]
) -> Iterator[np.ndarray]:
    """Yield the word positions at which each template's literal prefix matches."""
    prefix_words = sorted(
        {word for prefix in prefixes for allowed in prefix for word in allowed}
    )
    prefix_codes = pc.index_in(
        words.vocabulary, pa.array(prefix_words, pa.string())
    ).fill_null(-1)
    encoded_words = np.append(prefix_codes.to_numpy()[words.codes], -1)
    candidate_starts = np.flatnonzero(encoded_words >= 0)
    for prefix in prefixes:
        starts = candidate_starts
        for offset, allowed in enumerate(prefix):
            is_allowed = np.array([*(word in allowed for word in prefix_words), False])
            starts = starts[is_allowed[encoded_words[starts + offset]]]
        yield starts
