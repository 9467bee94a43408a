"""Count regression, resampling, inflation, level shifts and the raw export study against plain NumPy."""

import itertools
import tracemalloc

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from dockstat.operators.count_regression import fit_counts
from dockstat.operators.moments import Moments, grouped_moments, products
from dockstat.operators.penalized import elastic_net
from dockstat.operators.resampling import resampled_sums, resampled_weights
from dockstat.operators.segments import level_segments
from dockstat.plans import inference, raw_study, shifts
from dockstat.sources.tables import read_table
from tests.test_models import _design, _elastic_net


def encoded(spark, x, y):
    rows = [(k, [float(v) for v in a], float(b)) for k, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, x array<double>, label double").select(
        "id", array_to_vector("x").alias("features"), "label").repartition(3)


def moments(x, y):
    z = np.column_stack([x, y])
    rows = products(z - z.mean(0))
    return Moments(z.mean(0), rows.T @ rows)


@pytest.mark.parametrize("lam,alpha", [(0.3, 1.0), (0.2, 0.4), (0.5, 0.0), (0.0, 0.0)])
def test_elastic_net_from_moments(lam, alpha):
    draw = np.random.default_rng(3)
    x = draw.normal(5, 2, (200, 6))
    x[:, 3], x[:, 4] = x[:, 0] * x[:, 1], 7.0
    y = x @ [2, 0, -1, 0.5, 3, 0] + draw.normal(0, 1, 200)
    intercept, weights = elastic_net(moments(x, y), lam, alpha)
    plain, expected = _elastic_net(x, y, lam, alpha, 100_000)
    assert np.allclose(weights, expected, atol=1e-6) and np.isclose(intercept, plain, atol=1e-5)
    error = ((y - intercept - x @ weights) ** 2).sum()
    assert np.isclose(moments(x, y).squared_error(intercept, weights), error)


def test_equal_features_share_their_weight():
    x = np.random.default_rng(4).normal(0, 1, (50, 2))
    y = x @ [2.0, 1.0]
    _, weights = elastic_net(moments(np.column_stack([x, x[:, 0]]), y), 0.0, 0.0)
    assert np.allclose(weights, [1, 1, 1])


def test_count_regression_balances_every_slot(spark):
    draw = np.random.default_rng(5)
    level = draw.integers(0, 4, 400)
    x = np.column_stack([level == 0, level == 1, level == 2, draw.normal(0, 1, 400), np.ones(400)]).astype(float)
    y = draw.poisson(np.exp(1 + 0.5 * x[:, 3] + x[:, 0]))
    y[level == 1] = 0  # the likelihood only approaches its maximum
    intercept, weights = fit_counts(encoded(spark, x, y))
    mean = np.exp(intercept + x @ weights)
    assert np.allclose(x.T @ (y - mean), 0, atol=1e-6) and mean[level == 1].max() < 1e-6
    assert np.exp(fit_counts(encoded(spark, x, y * 0))[0]) < 1e-100
    with pytest.raises(Exception, match="negative"):
        fit_counts(encoded(spark, x, y - 1.0))


def test_count_model_keeps_totals(spark, odd):
    rows = inference.fit_count_model(spark, odd)
    days = read_table(spark, odd, "station_days").select("instant", "weekday").dropDuplicates(["instant"])
    sums = rows.join(days, "instant").groupBy("weekday").agg(F.sum("cnt").alias("a"), F.sum("prediction").alias("b")).collect()
    assert len(sums) == 7 and all(r.a == pytest.approx(r.b, rel=1e-6) for r in sums)
    assert rows.where("prediction < 0 OR prediction IS NULL").count() == 0


def test_resampled_weights_spread_like_plain_resampling(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(0, 1, (150, 2))
    y = x @ [1.0, 0.0] + draw.normal(0, 1, 150)
    rows = encoded(spark, x, y)
    _, start = elastic_net(moments(x, y), 0.1, 1.0)
    found = resampled_weights(rows, F.xxhash64("id"), 1000, 0.1, 1.0, start)
    again = resampled_weights(rows.repartition(5), F.xxhash64("id"), 1000, 0.1, 1.0, start)
    assert np.allclose(found, again)
    plain = np.array([elastic_net(moments(x[i], y[i]), 0.1, 1.0)[1] for i in draw.integers(0, 150, (4000, 150))])
    low, high = np.quantile(found[:, 1], [0.025, 0.975])
    assert 0.01 < (plain[:, 0] < low).mean() < 0.04 and 0.01 < (plain[:, 0] > high).mean() < 0.04


def test_memory_of_resampling_does_not_grow_with_the_rows():
    z, keys, peaks = np.random.default_rng(9).normal(0, 1, (8192, 5)), np.arange(8192) * 7919, []
    for n in (512, 8192):
        tracemalloc.start()
        sums = resampled_sums(z[:n], keys[:n], 1000)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]
    parts = [resampled_sums(z[a: a + 1000], keys[a: a + 1000], 1000) for a in range(0, 8192, 1000)]
    assert sums.shape == (1000, 15) and np.allclose(sums, sum(parts))


def test_inflation_equals_regression_on_other_variables(spark, sf001):
    from dockstat.plans.specs import ALL_SPEC
    x, _, _ = _design(spark, sf001, ALL_SPEC)
    found = {r.slot: r for r in inference.feature_inflation(spark, sf001).collect()}
    names = {r.slot: r.variable for r in found.values()}
    assert set(found) == set(np.flatnonzero(x.std(0) > 0))
    for slot, row in found.items():
        others = [k for k in names if names[k] != row.variable]
        a, b = x[:, others] - x[:, others].mean(0), x[:, slot] - x[:, slot].mean()
        rest = b - a @ np.linalg.lstsq(a, b, rcond=None)[0]
        assert row.r2 == pytest.approx(1 - rest @ rest / (b @ b), abs=1e-8)


def test_segments_are_the_cheapest_of_all_cuts():
    draw = np.random.default_rng(7)
    for _ in range(30):
        values, penalty = draw.integers(0, 4, 9).astype(float), float(draw.choice([0.0, 0.5, 2.0]))
        best = None
        for r in range(9):
            for cuts in itertools.combinations(range(1, 9), r):
                parts = list(zip([0, *cuts], [*cuts, 9]))
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in parts)
                best = min(best or (np.inf, 0), (round(cost, 9), len(parts)))
        found = level_segments(values, penalty)
        cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in found)
        assert (round(cost, 9), len(found)) == best


def test_shifts_cover_every_day_once(spark, sf001):
    found = shifts.detect_demand_shifts(spark, sf001).toPandas().sort_values(["station_id", "first_day"])
    days = shifts.drop_incomplete(shifts.current_days(spark, sf001, [*shifts.STATION_FEATURES, "cnt"]), shifts.STATION_FEATURES)
    counts = {r.station_id: r["count"] for r in days.groupBy("station_id").count().collect() if r["count"] >= 30}
    assert found.groupby("station_id").days.sum().to_dict() == counts
    after = found.groupby("station_id").first_day.shift(-1)
    assert (found.last_day < after)[after.notna()].all()


def test_raw_exports_are_tuned_like_plain_cross_validation(spark, odd):
    row = raw_study.tune_raw_exports(spark, odd).first()
    valid, _ = raw_study.split_valid_exports(read_table(spark, odd, "day_lines").where(F.col("file") == row.file))
    days = valid.toPandas().sort_values("line_no").drop_duplicates("dteday", keep="last")
    x, _ = raw_study._design(days, raw_study.FINAL_SPEC)
    y, fold = days["cnt"].to_numpy(float), np.array([d.toordinal() - 719163 for d in days["dteday"]]) % 2
    r2 = []
    for f in (0, 1):
        a, b = x[fold != f], y[fold != f]
        intercept, weights = _elastic_net(a, b, row.reg_param, row.elastic_net_param, 20_000)
        error = y[fold == f] - intercept - x[fold == f] @ weights
        r2.append(1 - (error @ error) / ((y[fold == f] - y[fold == f].mean()) ** 2).sum())
    assert row.n == len(days) and row.mean_r2 == pytest.approx(np.mean(r2), abs=1e-6)


def test_moments_of_groups_add_up(spark):
    x, y = np.random.default_rng(8).normal(0, 1, (2, 60, 1))
    found = grouped_moments(encoded(spark, x, y[:, 0]), F.col("id") % 3)
    assert sum(m.n for m in found.values()) == 60
    assert np.allclose((found[0] + found[1] + found[2]).mean, [x.mean(), y.mean()])
