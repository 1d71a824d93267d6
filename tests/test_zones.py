import math
import random
from fractions import Fraction
from itertools import pairwise

import pytest
from kerbside.schemas import ZONE_FEATURES
from kerbside.sources.zone_lookup import parse_lookup, read_lookup_lines
from tests.comparing import assert_same_rows
from tests.samples import LOOKUP_LINES, feature, make_df


def make_zone_features_df(spark, features):
    return make_df(spark, list(enumerate(features, start=1)), ZONE_FEATURES)


@pytest.fixture
def lookup_file(tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_bytes(("\r\n".join(LOOKUP_LINES) + "\r\n").encode("utf-8-sig"))
    return str(path)


def test_parse_lookup_handles_quoted_fields_and_null_marker(spark, lookup_file):
    assert_same_rows(
        parse_lookup(read_lookup_lines(spark, lookup_file)),
        [
            (2, "ok", 1, "North", 'Harbour, "Old"', "Inner"),
            (3, "ok", 2, "Nowhere", None, None),
            *((line_no, "bad", None, None, None, None) for line_no in range(5, 10)),
            (10, "ok", 300, "South", " Île ", None),
            (11, "ok", 7, "North", "First thought", "Inner"),
            (12, "ok", 7, "South", "Second thought", None),
        ],
    )


def winding_number(ring, x, y):
    """Return the ring's winding number around (x, y), or None if the point is on the boundary.

    Uses exact arithmetic.
    """
    winding = 0
    for start, end in pairwise(ring):
        (ax, ay), (bx, by) = (
            (Fraction(vx) - x, Fraction(vy) - y) for vx, vy in (start, end)
        )
        cross = ax * by - ay * bx
        if cross == 0 and ax * bx + ay * by <= 0:
            return None
        winding += (ax <= 0 < bx and cross < 0) - (bx <= 0 < ax and cross > 0)
    return winding


def find_first_containing_polygon(polygons, x, y):
    for polygon_no, (shell, *holes) in enumerate(polygons, start=1):
        if winding_number(shell, x, y) and all(
            winding_number(hole, x, y) == 0 for hole in holes
        ):
            return polygon_no
    return None


def random_star_ring(rng, x, y, max_radius):
    angles = sorted(rng.uniform(0, math.tau) for _ in range(9))
    radii = [rng.uniform(max_radius / 2, max_radius) for _ in angles]
    ring = [
        [round(x + r * math.cos(a)), round(y + r * math.sin(a))]
        for a, r in zip(angles, radii)
    ]
    return [*ring, ring[0]][:: rng.choice([1, -1])]
