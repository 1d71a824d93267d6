import re

import pytest

from kerbside.errors import InputError
from kerbside.llm import queries
from kerbside.llm.license_templates import Automaton, extract_words
from kerbside.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    read_stored_rows,
    make_texts_df,
    with_conflicting_columns,
    write_documents,
)

PHRASES = {
    "gpl": b"gnu general public license",
    "apache": b"apache license",
    "cc-by": b"cc by",
    "mit": b"mit license",
}
# A synthetic license template.
LICENSE_TEMPLATE = """You may <<beginOptional>> freely
<<beginOptional>> and gladly <<endOptional>><<endOptional>>
copy <<var;name="work";original="this";match=".+">> until <<var;name="year";match="\\d{4}|">> ends
<<beginOptional>> for good <<endOptional>>"""


@pytest.mark.parametrize(
    ("text", "end"),
    [
        ("You may copy it until 2030 ends", 7),
        (
            "you MAY, freely and gladly, copy it until it rains until ends for good now",
            14,
        ),
        ("You may freely copy it until ends for now", 7),
        ("You may and gladly copy it until 2030 ends", None),
        ("You may not copy it until 2030 ends", None),
        ("You may copy until 2030 ends", None),
        ("You may copy it until 203 ends", None),
        ("You may copy it until 2030", None),
    ],
)
def test_only_optional_and_variable_regions_may_differ(text, end):
    words = extract_words(text)
    assert (
        Automaton.compile(LICENSE_TEMPLATE).longest_match(
            words.__getitem__, 0, len(words)
        )
        == end
    )


@pytest.mark.parametrize(
    "markup",
    ["", "a <<beginOptional>> b", "a <<endOptional>>", "<<var>> a", "a <<other>>"],
)
def test_invalid_markup_raises_input_error(markup):
    with pytest.raises(InputError):
        Automaton.compile(markup)


def test_license_family_detection_matches_brute_force(spark, medium_dir, tmp_path):
    extra_texts = ["cc cc-BY cc_by", "MİT license émit license", "mit", "license"]
    extra_texts.append("x " * 100_000 + "CC by")
    texts = (
        [row["text"] for row in read_stored_rows(medium_dir)]
        + EDGE_CASE_TEXTS
        + extra_texts
    )
    actual = collect_sorted_by_id(
        queries.license_labels(spark, write_documents(tmp_path, texts))
    )
    for text, row in zip(texts, actual, strict=True):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        matches = [
            (start, label)
            for label, phrase in PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start:][: len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_variable_region_length_is_limited_only_by_its_pattern(spark):
    # Synthetic notices with long lists of files and copyright holders.
    mit_template = """Permission is hereby granted, free of charge, to any person obtaining a copy of {},
    to deal in the Software without restriction, including without limitation the rights to use,
    copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following
    conditions"""
    texts = [
        mit_template.format(f"{first_word} {'guide to it ' * 2000}")
        for first_word in ("this", "that")
    ]
    texts.append(f"Copyright {'all holders ' * 20} All rights reserved.")
    texts.append("Copyright Made-Up Ltd. All rights reserved. " * 500)
    mit, unmatched, many_holders, repeated = collect_sorted_by_id(
        scan_licenses(make_texts_df(spark, texts))
    )
    assert [match.label for match in mit.licenses] == [
        "mit"
    ] and unmatched.licenses == []
    assert [(match.start, match.end) for match in many_holders.licenses] == [
        (0, 44),
        (41, 44),
    ]
    assert (
        len(repeated.licenses) == 1000 and repeated.licenses[0].end == repeated.n_words
    )


def test_distinguishes_standard_license_notices(spark):
    expected = {
        "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
        "under the terms of the GNU Lesser General Public Licence as published by the Free"
        " Software Foundation; either version 2.1": {"lgpl-2.1"},
        "licensed under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc-4.0"},
        "Copyright 2020 Made-Up Ltd. All rights reserved.": {"all-rights-reserved"},
        "Some rights reserved.": set(),
    }
    docs = with_conflicting_columns(
        make_texts_df(spark, expected), "licenses", "n_words"
    )
    scanned = collect_sorted_by_id(scan_licenses(docs.union(docs)))
    assert [{match.label for match in row.licenses} for row in scanned[::2]] == [
        *expected.values()
    ]
    assert scanned[::2] == scanned[1::2]
    assert scan_licenses(docs.limit(0)).collect() == []
