"""All hosts in these tests are fictitious."""

import random

import pytest

from kerbside.errors import InputError
from kerbside.functions.frames import create_local_dataframe
from kerbside.llm import queries
from kerbside.llm.url_filter import compile_rules, filter_urls
from tests.llm.corpus import (
    assert_matches_table_sql,
    collect_sorted_by_id,
    with_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def collect_url_verdicts(spark, urls, index, **options):
    pages = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(urls), "no int, url string"), "HOST"
    )
    verdicts = filter_urls(pages, index, **options).select(
        "no", "host", "path", "rule", "verdict"
    )
    return [row[1:] for row in collect_sorted_by_id(verdicts)]


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir)
    assert_matches_table_sql(verdicts, queries.URL_VERDICTS_SQL, medium_dir, "pages")


def test_hand_labelled_urls_get_expected_verdicts(spark):
    long_host = "a." * 100_000 + "example.org"
    expected = {
        "x://W.Example.ORG/en/12?x=/es/": (
            "w.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/#://x": ("É.com", "/de/", "com/de/", "block"),
        "http://x.com:80/de/": ("x.com:80", "/de/", None, "allow"),
        f"http://{long_host}/es/": (long_host, "/es/", "example.org/es/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    index = compile_rules(
        create_local_dataframe(spark, queries.URL_RULES, RULES_SCHEMA)
    )
    assert (
        collect_url_verdicts(spark, [*expected] * 2, index) == [*expected.values()] * 2
    )
    assert collect_url_verdicts(spark, [], index) == []


def test_matches_brute_force_with_hash_collisions_and_multiple_segments(spark):
    rng = random.Random(1)

    def generate_address():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(150)]
    addresses = [generate_address() for _ in range(400)]
    index = compile_rules(
        create_local_dataframe(spark, rules, RULES_SCHEMA),
        segment_bytes=700,
        key_mask=3,
    )

    def match_rule(host, path):
        matches = (
            (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        )
        _, verdict, rule = max(matches, default=(0, "allow", None))
        return host, path, rule, verdict

    assert len(index.segments) > 4
    assert collect_url_verdicts(
        spark, [f"x://{h}{p}" for h, p in addresses], index
    ) == [match_rule(*p) for p in addresses]


def test_handles_null_and_empty_rules_and_rejects_invalid_rules(spark):
    index = compile_rules(
        create_local_dataframe(
            spark, [(None, "/", "block"), ("A.b", None, "block")], RULES_SCHEMA
        )
    )
    assert collect_url_verdicts(spark, ["x://a.b"], index) == [
        ("a.b", "", "a.b", "block")
    ]
    empty_index = compile_rules(create_local_dataframe(spark, [], RULES_SCHEMA))
    assert collect_url_verdicts(spark, ["x://a/"], empty_index, default="block") == [
        ("a", "/", None, "block")
    ]
    with pytest.raises(InputError, match="2 URL rules"):
        compile_rules(
            create_local_dataframe(
                spark, [("a", "/", None), ("a", "x", "block")], RULES_SCHEMA
            )
        )
