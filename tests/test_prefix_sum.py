"""Bucketed prefix sums equal a plain running sum, whatever the bucket count."""

import random

import pytest

from sftforge.operators.sampling import bucketed_prefix_sum


@pytest.mark.parametrize("buckets", [1, 3, 4096])
def test_prefix_sum_equals_brute_force(spark, buckets):
    rng = random.Random(5)
    rows = []
    for g in range(4):
        orders = rng.sample(range(-50, 10_000), 30 if g else 1)
        rows += [(g, o, rng.randint(0, 9)) for o in orders]
    df = spark.createDataFrame(rows, "g int, o bigint, v int")
    got = {(r.g, r.o): r.prefix for r in bucketed_prefix_sum(df, "g", "o", "v", buckets).collect()}
    want = {}
    for g in range(4):
        total = 0
        for _, o, v in sorted(r for r in rows if r[0] == g):
            want[(g, o)] = total
            total += v
    assert got == want
