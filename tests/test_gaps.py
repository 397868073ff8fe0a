from itertools import pairwise
from random import Random

import pytest

from salesflow.operators.gaps import missing_ranges
from tests.support import make_df, sorted_rows

random = Random(2)
BLOCK_EDGES = [sign * 2**bits for sign in (1, -1) for bits in (0, 6, 24, 44, 61)]


@pytest.mark.parametrize(
    "numbers",
    [
        [],
        [5, 5],
        list(range(-130, 130)),
        [-(2**63), -(2**63) + 2, -1, 2**63 - 3, 2**63 - 1],
        [edge + random.randint(-70, 70) for edge in BLOCK_EDGES for _ in range(150)],
    ],
    ids=["none", "one", "complete", "extremes", "around block edges"],
)
def test_missing_ranges_match_reference(spark, numbers):
    df = make_df(spark, "number bigint", [(number,) for number in [*numbers, None]])
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(sorted(numbers)) if b - a > 1
    ]
    assert sorted_rows(missing_ranges(df, "number")) == expected
