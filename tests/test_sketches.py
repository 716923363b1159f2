"""Approximate tag counts and quartiles stay within their stated error of the exact answers."""

import math
import os

import pytest

from sftforge.plans import jobs
from sftforge.plans.corpus import clean_examples
from sftforge.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_tag_counts_within_eps(spark, folder):
    eps = 0.001
    exact = {r.tag: r.n_occurrences for r in jobs.tag_counts(spark, folder).collect()}
    total = sum(exact.values())
    est = {r.tag: r.est_occurrences for r in jobs.approx_tag_counts(spark, folder, eps).collect()}
    assert set(est) <= set(exact)
    for tag, n in est.items():
        assert abs(n - exact[tag]) <= eps * total
    for tag, n in exact.items():
        if n >= 2 * eps * total:
            assert tag in est


def test_approx_quartiles_rank_error(spark, folder):
    got = {(r.measure, r.stat): r.value for r in jobs.approx_profile_quartiles(spark, folder).collect()}
    rows = clean_examples(read_table(spark, folder, "posts")).select("text_length", "score")
    values = {m: sorted(float(r[m]) for r in rows.collect() if r[m] is not None) for m in ("text_length", "score")}
    for (measure, stat), value in got.items():
        q = float(stat.rstrip("%")) / 100
        vals = values[measure]
        n = len(vals)
        lo, hi = math.ceil((q - 0.01) * n), math.ceil((q + 0.01) * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == value]
        assert ranks and ranks[0] <= hi and ranks[-1] >= lo, (measure, stat, value)
    assert {s for _, s in got} == {"25%", "50%", "75%"}
