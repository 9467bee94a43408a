"""Model jobs checked against NumPy: least squares, elastic net optimality, CV and per-group fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from dockstat.operators.encode import FeatureSpec, fit_encoding, with_label
from dockstat.operators.grouped_ols import grouped_ols
from dockstat.operators.regression import fit
from dockstat.operators.tuning import cross_validate, grid
from dockstat.plans import daily_model, hourly, planted, specs, tuning_jobs


def _design(spark, base, spec=specs.FINAL_SPEC):
    rows = daily_model.daily_model_rows(spark, base, spec)
    enc = fit_encoding(rows, spec).transform(rows).select(vector_to_array("features").alias("x"), "label",
                                                          "instant", "station_id", "dteday")
    pdf = enc.toPandas().sort_values("instant")
    return np.array(pdf.x.tolist()), pdf.label.to_numpy(), pdf


def _elastic_net(X, y, lam, alpha, iters=5000):
    """Coordinate descent on the standardized problem (population standard deviations)."""
    n, p = X.shape
    mu, sd = X.mean(0), X.std(0)
    sy = y.std()
    Z = (X - mu) / np.where(sd > 0, sd, 1)
    yc = y - y.mean()
    b = np.zeros(p)
    for _ in range(iters):
        old = b.copy()
        for j in range(p):
            if sd[j] == 0:
                continue
            rho = Z[:, j] @ (yc - Z @ b + Z[:, j] * b[j]) / n
            b[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0) / (1 + lam * (1 - alpha) / sy)
        if np.max(np.abs(b - old)) < 1e-12:
            break
    beta = b / np.where(sd > 0, sd, 1)
    return y.mean() - mu @ beta, beta


def test_ols_matches_lstsq(spark, sf001):
    X, y, _ = _design(spark, sf001)
    coef = daily_model.fit_ols(spark, sf001).orderBy("slot").toPandas()
    A = np.column_stack([np.ones(len(y)), X])
    want = np.linalg.lstsq(A, y, rcond=None)[0]
    assert np.allclose(coef.coefficient.to_numpy(), want, rtol=1e-6, atol=1e-6)


def test_elastic_net_matches_coordinate_descent(spark, sf001):
    X, y, _ = _design(spark, sf001)
    b0, beta = _elastic_net(X, y, 1.0, 1.0)
    coef = daily_model.fit_elastic_net(spark, sf001).orderBy("slot").toPandas()
    assert coef.coefficient.iloc[0] == pytest.approx(b0, abs=1e-4)
    assert np.allclose(coef.coefficient.to_numpy()[1:], beta, atol=1e-4)


def test_residuals_sum_to_zero_and_are_observed_minus_predicted(spark, sf001):
    res = daily_model.fit_and_export_residuals(spark, sf001).toPandas()
    assert abs(res.residual.sum()) < 1e-6 * len(res) * res.cnt.mean()
    assert np.allclose(res.cnt - res.prediction, res.residual)


def test_training_metrics_consistent(spark, sf001):
    m = daily_model.training_metrics(spark, sf001).first()
    assert m.rmse == pytest.approx(np.sqrt(m.mse))
    assert m.r2_adj == pytest.approx(1 - (1 - m.r2) * (m.n - 1) / (m.n - m.p - 1))


def test_slot_layout_matches_vector_width(spark, sf001):
    X, _, _ = _design(spark, sf001)
    layout = daily_model.feature_slot_layout(spark, sf001).orderBy("slot").collect()
    assert len(layout) == X.shape[1]
    assert [r.variable for r in layout[-6:]] == ["temp", "hum", "windspeed", "th", "tw", "hw"]


def test_cross_validation_matches_numpy_folds(spark, sf001):
    X, y, pdf = _design(spark, sf001)
    days = (pd.to_datetime(pdf.dteday) - pd.Timestamp("1970-01-01")).dt.days
    folds = ((pdf.station_id + days) % 2).to_numpy()
    got = {(r.reg_param, r.elastic_net_param): r.mean_r2 for r in tuning_jobs.cross_validate_grid(spark, sf001).collect()}
    for lam, alpha in [(0.4, 1.0), (1.0, 0.0), (0.6, 0.4)]:
        r2s = []
        for f in (0, 1):
            tr, te = folds != f, folds == f
            b0, beta = _elastic_net(X[tr], y[tr], lam, alpha)
            pred = b0 + X[te] @ beta
            r2s.append(1 - np.sum((y[te] - pred) ** 2) / np.sum((y[te] - y[te].mean()) ** 2))
        assert got[(lam, alpha)] == pytest.approx(np.mean(r2s), abs=1e-6)


def test_cv_results_do_not_depend_on_partitioning(spark):
    # Made-up two-feature series split into key-based folds.
    rows = spark.createDataFrame([(float(i), float(i % 7), 2.0 * i - 3.0 * (i % 7) + (i % 5), i % 2)
                                  for i in range(200)], "x double, z double, y double, fold int")
    spec = FeatureSpec(label="y", numerics=("x", "z"))
    enc = fit_encoding(rows, spec)
    points = grid([0.0, 0.5], [0.0, 1.0])
    a = cross_validate(enc.transform(with_label(rows, spec)).cache(), "fold", 2, points)
    b = cross_validate(enc.transform(with_label(rows.repartition(7), spec)).cache(), "fold", 2, points)
    assert [r["mean_r2"] for r in a] == pytest.approx([r["mean_r2"] for r in b], abs=1e-12)


def test_grouped_ols_matches_numpy_per_group(spark):
    rng = np.random.default_rng(7)
    data = []
    for g in range(4):
        n = [40, 3, 25, 30][g]
        for _ in range(n):
            x1, x2 = rng.normal(), rng.normal()
            data.append((g, x1, x2, 1.0 + g + 2.0 * x1 - x2 + 0.1 * rng.normal()))
    data += [(5, 1.0, float(i), 2.0 * i) for i in range(6)]  # first feature constant: singular with intercept
    df = spark.createDataFrame(data, "g long, x1 double, x2 double, y double")
    got = {r.g: r for r in grouped_ols(df, "g", "y", ["x1", "x2"], min_rows=5).collect()}
    assert got[1].intercept is None and got[1].r2 is None
    assert got[5].intercept is None
    for g in (0, 2, 3):
        rows = np.array([d[1:] for d in data if d[0] == g])
        A = np.column_stack([np.ones(len(rows)), rows[:, :2]])
        w = np.linalg.lstsq(A, rows[:, 2], rcond=None)[0]
        r = got[g]
        assert [r.intercept, r.b_x1, r.b_x2] == pytest.approx(list(w), abs=1e-8)
        res = rows[:, 2] - A @ w
        assert r.r2 == pytest.approx(1 - res @ res / np.sum((rows[:, 2] - rows[:, 2].mean()) ** 2), abs=1e-10)


def test_planted_row_fit_recovers_planted_weights(spark, sf001):
    got = {r.term: r.coefficient for r in planted.planted_demand_row_fit(spark, sf001).collect()}
    for term, want in {"temp": 4000, "hum": -1000, "windspeed": -2000, "tw": 2000}.items():
        assert got[term] == pytest.approx(want, rel=0.02)
    assert abs(got["th"]) < 50 and abs(got["hw"]) < 50


def test_planted_day_fit_quality(spark, sf001):
    r = planted.planted_demand_day_fit(spark, sf001).first()
    assert r.n == 2499 and r.p == 29
    assert r.r2 == pytest.approx(0.862369, abs=1e-6)
    assert r.r2_adj == pytest.approx(0.860752, abs=1e-6)


def test_saved_model_scores_identically(spark, sf001):
    df = daily_model.saved_model_roundtrip(spark, sf001)
    assert df.filter(F.col("prediction") != F.col("prediction_reloaded")).count() == 0
    assert df.count() > 0


def test_hourly_model_metrics_match_lstsq(spark, sf001):
    rows = with_label(hourly.model_rows(hourly.hourly_rows(spark, sf001), hourly.HOURLY_SPEC), hourly.HOURLY_SPEC)
    model = fit(rows, hourly.HOURLY_SPEC, 0.0, 0.0)
    enc = model.pipeline.stages[:-1]
    data = rows
    for st in enc:
        data = st.transform(data)
    pdf = data.select(vector_to_array("features").alias("x"), "label").toPandas()
    X, y = np.array(pdf.x.tolist()), pdf.label.to_numpy()
    A = np.column_stack([np.ones(len(y)), X])
    w = np.linalg.lstsq(A, y, rcond=None)[0]
    r2 = 1 - np.sum((y - A @ w) ** 2) / np.sum((y - y.mean()) ** 2)
    assert hourly.hourly_demand_model(spark, sf001).first().r2 == pytest.approx(r2, abs=1e-6)


def test_station_residual_profile_matches_pandas(spark, sf001):
    res = daily_model.final_residuals(spark, sf001).toPandas()
    days = daily_model.daily_model_rows(spark, sf001).select("instant", "weekday").toPandas()
    res = res.merge(days, on="instant")
    sd = res.residual.std()
    got = daily_model.station_residual_profile(spark, sf001).toPandas().set_index(["station_id", "weekday"])
    for (sid, wd), g in res.groupby(["station_id", "weekday"]):
        row = got.loc[(sid, wd)]
        assert row.n == len(g)
        assert row.mean_residual == pytest.approx(g.residual.mean(), abs=1e-6)
        assert row.share_beyond == pytest.approx((g.residual.abs() > 3 * sd).mean())


def test_residual_autocorrelation_and_profile_match_pandas(spark, sf001):
    res = daily_model.final_residuals(spark, sf001).toPandas()
    got = daily_model.residual_autocorrelation(spark, sf001).toPandas().set_index("station_id")
    for sid, g in res.groupby("station_id"):
        e = g.sort_values("dteday").residual.to_numpy()
        d = e - e.mean()
        want = (d[:-1] @ d[1:]) / (d @ d) if len(e) >= 3 and e.min() != e.max() else None
        assert got.loc[sid].n == len(e)
        assert got.loc[sid].r1 == pytest.approx(want, abs=1e-9)
    temps = daily_model.daily_model_rows(spark, sf001).select("instant", "temp").toPandas()
    res = res.merge(temps, on="instant")
    lo, hi = res.temp.min(), res.temp.max()
    res["bin"] = np.minimum(np.floor(10 * (res.temp - lo) / (hi - lo)).astype(int) + 1, 10)
    prof = daily_model.residual_profile(spark, sf001).toPandas().set_index("bin")
    for b, g in res.groupby("bin"):
        assert prof.loc[b].n == len(g)
        assert prof.loc[b].mean_residual == pytest.approx(g.residual.mean(), abs=1e-6)
        assert prof.loc[b].max_residual == pytest.approx(g.residual.max(), abs=1e-6)


def test_holdout_evaluate_matches_numpy(spark, sf001):
    X, y, pdf = _design(spark, sf001)
    days = (pd.to_datetime(pdf.dteday) - pd.Timestamp("1970-01-01")).dt.days
    folds = ((pdf.station_id + days) % 2).to_numpy()
    b0, beta = _elastic_net(X[folds == 0], y[folds == 0], 1.0, 1.0)
    yt = y[folds == 1]
    err = yt - (b0 + X[folds == 1] @ beta)
    got = daily_model.holdout_evaluate(spark, sf001).first()
    assert got.n == len(yt)
    assert got.mse == pytest.approx(np.mean(err ** 2), rel=1e-6)
    assert got.mae == pytest.approx(np.mean(np.abs(err)), rel=1e-6)
    assert got.r2 == pytest.approx(1 - np.sum(err ** 2) / np.sum((yt - yt.mean()) ** 2), abs=1e-6)


def test_residual_moments_and_flags_match_pandas(spark, sf001):
    e = daily_model.final_residuals(spark, sf001).toPandas()
    r = e.residual.to_numpy()
    d = r - r.mean()
    m2, m3, m4 = np.mean(d ** 2), np.mean(d ** 3), np.mean(d ** 4)
    got = daily_model.residual_diagnostics(spark, sf001).first()
    assert got.n == len(r)
    assert got.stddev == pytest.approx(r.std(ddof=1), rel=1e-9)
    assert got.skewness == pytest.approx(m3 / m2 ** 1.5, rel=1e-6)
    assert got.excess_kurtosis == pytest.approx(m4 / m2 ** 2 - 3, rel=1e-6)
    flagged = {row.instant for row in daily_model.flag_unusual_days(spark, sf001).collect()}
    assert flagged == set(e.instant[np.abs(r / r.std(ddof=1)) > 3])


def test_per_station_models_match_numpy(spark, sf001):
    cols = ["workingday", "temp", "hum", "windspeed"]
    days = daily_model.current_days(spark, sf001, [*cols, "cnt"]).toPandas().dropna(subset=cols)
    got = hourly.per_station_demand_models(spark, sf001).toPandas().set_index("station_id")
    for sid, g in days.groupby("station_id"):
        A = np.column_stack([np.ones(len(g)), g[cols].to_numpy(dtype=float)])
        yv = g.cnt.to_numpy(dtype=float)
        w = np.linalg.lstsq(A, yv, rcond=None)[0]
        row = got.loc[sid]
        assert row.n == len(g)
        assert [row.intercept, row.b_workingday, row.b_temp, row.b_hum, row.b_windspeed] == \
            pytest.approx(list(w), rel=1e-6, abs=1e-6)
        res = yv - A @ w
        assert row.r2 == pytest.approx(1 - res @ res / np.sum((yv - yv.mean()) ** 2), abs=1e-8)


def test_log_linear_fit_matches_lstsq(spark, sf001):
    spec = hourly.LOG_HOURLY_SPEC
    rows = with_label(hourly.model_rows(hourly.hourly_rows(spark, sf001), spec), spec, F.ln(F.col("cnt")))
    enc = fit_encoding(rows, spec).transform(rows).select(vector_to_array("features").alias("x"), "label").toPandas()
    X, y = np.array(enc.x.tolist()), enc.label.to_numpy()
    A = np.column_stack([np.ones(len(y)), X])
    w = np.linalg.lstsq(A, y, rcond=None)[0]
    mse = np.mean((y - A @ w) ** 2)
    got = hourly.fit_log_linear(spark, sf001).orderBy("slot").toPandas()
    assert np.allclose(got.coefficient.to_numpy(), w, rtol=1e-6, atol=1e-6)
    assert got.mse.iloc[0] == pytest.approx(mse, rel=1e-6)


def test_ridge_search_matches_numpy(spark, sf001):
    X, y, pdf = _design(spark, sf001, specs.REDUCED_SPEC)
    days = (pd.to_datetime(pdf.dteday) - pd.Timestamp("1970-01-01")).dt.days
    folds = ((pdf.station_id + days) % 3).to_numpy()
    got = {r.reg_param: r for r in tuning_jobs.cross_validate_ridge(spark, sf001).collect()}
    for lam in (0.3, 1.0):
        r2s, rmses = [], []
        for f in range(3):
            tr, te = folds != f, folds == f
            b0, beta = _elastic_net(X[tr], y[tr], lam, 0.0)
            err = y[te] - b0 - X[te] @ beta
            r2s.append(1 - err @ err / np.sum((y[te] - y[te].mean()) ** 2))
            rmses.append(np.sqrt(np.mean(err ** 2)))
        assert got[lam].mean_r2 == pytest.approx(np.mean(r2s), abs=1e-6)
        assert got[lam].mean_rmse == pytest.approx(np.mean(rmses), rel=1e-6)
