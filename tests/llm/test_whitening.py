"""Whitening against a plain computation with whole numbers of any size; the vectors are made up."""

import numpy as np
import pytest

from lakeloom.llm import whitening

VECTORS = "vec_id long, embedding array<float>, centre string"


def plain(rows, components):
    x = np.array(rows, dtype=object)
    off = len(x) * x - x.sum(0)
    variance, axes = np.linalg.eigh((off.T @ off / len(x) ** 3).astype(float))
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    return (off * off).sum(1), off.astype(float) / len(x) @ axes / np.sqrt(variance)


@pytest.mark.parametrize("spread", [3.0, 1e7])  # the second needs more than 64 bits
def test_matches_exact_covariance(spark, spread):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) * spread).astype(np.float32)
    data = [(i, row.tolist(), "x") for i, row in enumerate(rows)] + [(0, rows[0].tolist(), "again")]
    df = spark.createDataFrame(data, VECTORS).repartition(3)
    got = sorted(whitening.whiten(df.withColumn("embedding", whitening.fixed_point("embedding")), "vec_id", "embedding", 4).collect())
    whole = [[int(np.floor(64 * float(c))) + 1_000_000 for c in row] for _, row, _ in sorted(data)]
    deviation, whitened = plain(whole, 4)
    assert [int(r.deviation) for r in got] == deviation.tolist()
    found = np.array([r.whitened for r in got])
    signs = np.sign((found * whitened).sum(0))
    assert np.abs(found * signs - whitened).max() < 1e-7
    assert {r.n for r in got} == {61} and got[0].identity_error < 1e-9
    assert np.all(np.diff(got[0].explained) <= 0) and sum(got[0].explained) <= 1 + 1e-12


def test_unusable_vectors_are_left_out(spark):
    nan, far = float("nan"), float("inf")
    odd = [None, [], [None, 1.0], [nan, 1.0], [1.0, far], [1.0, 2.0, 3.0], [3e38, 1.0]]
    good = [[1.0, 2.0], [2.0, 1.0], [0.0, 0.5]]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(odd + good)] + [(None, [5.0, 5.0], "x")], VECTORS)
    got = whitening.whiten(df.withColumn("embedding", whitening.fixed_point("embedding")), "vec_id", "embedding").collect()
    assert {r.vec_id for r in got} == {7, 8, 9, None} and {r.n for r in got} == {4}


def test_without_variance_there_are_no_components(spark):
    equal = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, v array<long>")
    assert [r.whitened for r in whitening.whiten(equal, "vec_id", "v").collect()] == [[], []]
    assert whitening.whiten(equal.where("vec_id = 0"), "vec_id", "v").collect() == []
