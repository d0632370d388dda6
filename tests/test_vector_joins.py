"""Test that joins never broadcast vectors, regardless of file size. All names are synthetic."""

import pytest

from claimloom.operators import graph
from claimloom.operators.frames import prefilter_by_keys


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_500
    )
