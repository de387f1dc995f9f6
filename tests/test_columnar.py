"""Column statistics read as arrays, against NumPy, over several blocks and groups of rows built here."""

import numpy as np
import pandas as pd
import pytest

from propensia.operators import columnar
from propensia.operators.boosting import grow, histograms, joint_codes
from propensia.operators.quantiles import DECILES


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    n = 20_000
    table = pd.DataFrame({"g": rng.integers(0, 2, n).astype(str), "wide": rng.lognormal(size=n), "tied": np.round(rng.exponential(2, n)), "few": rng.integers(0, 3, n)})
    table.loc[rng.random(n) < 0.1, "wide"] = None
    return table.assign(empty=pd.Series([None] * n, dtype=float))


@pytest.mark.parametrize("by", [[], ["g"]])
def test_column_stats_are_exact_from_few_kept_points(spark, rows, by):
    columns = ["wide", "tied", "few", "empty"]
    got = columnar.column_stats(spark.createDataFrame(rows).repartition(5), columns, by, DECILES, points=20)
    for group, part in rows.groupby(by) if by else [((), rows)]:
        for c in columns:
            r, values = got[tuple(group), c], part[c].dropna().to_numpy(float)
            assert (r["rows"], r["n"]) == (len(part), len(values))
            if not len(values):
                assert r["nd"] == 0 and r["q"] is None
                continue
            assert r["nd"] == min(len(np.unique(values)), columnar.MAX_LEVELS + 1)
            assert (r["mn"], r["mx"]) == (values.min(), values.max())
            np.testing.assert_allclose(r["q"], np.quantile(values, DECILES), rtol=1e-12)


def test_kept_points_and_not_all_values_leave_the_tasks(spark, rows):
    sizes = [len(columnar.kept_ranks(n, 1024)) for n in (1, 1000, 131_072, 10_000_000)]
    assert sizes[:2] == [1, 1000] and max(sizes) <= 2048 + 1


def test_gram_matrix_of_complete_rows(spark, rows):
    x = rows[["wide", "tied"]].dropna().to_numpy()
    got = columnar.gram_matrix(spark.createDataFrame(rows), ["wide", "tied"])
    np.testing.assert_allclose(got, x.T @ x)


def test_trees_do_not_depend_on_the_order_of_rows():
    rng = np.random.default_rng(2)
    x = np.round(rng.lognormal(size=(3000, 6)), 1)
    y, w = (rng.random(3000) < 0.2 + 0.3 * (x[:, 0] > 1)).astype(float), rng.choice([0.7, 2.3], 3000)
    order = rng.permutation(3000)
    one, two = grow(x, y, w, 10, 5, 0.1, 5.0), grow(x[order], y[order], w[order], 10, 5, 0.1, 5.0)
    assert one[["feature", "cut", "child"]].equals(two[["feature", "cut", "child"]])


def test_features_of_few_bins_share_one_count():
    rng = np.random.default_rng(3)
    bins = np.array([64, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 64])
    codes = np.array([rng.integers(0, b, 5000) for b in bins], np.uint8)
    weights, place, rows = rng.integers(0, 100, (2, 5000)).astype(float), rng.integers(0, 3, 2500), np.arange(0, 5000, 2)
    groups = joint_codes(codes, 4096)
    assert [sorted(features) for features, *_ in groups] == [[*range(1, 13)], [0, 13]]
    for by in (groups, joint_codes(codes, 1)):
        sums = histograms(by, rows, place, weights, 3)
        for k, code in enumerate(codes):
            for part, weight in zip(sums, weights, strict=True):
                assert (part[k] == np.bincount(place * 64 + code[rows], weight[rows], 192).reshape(3, 64)).all()
