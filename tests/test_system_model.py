"""System-level daily table and model: assembly against reference SQL, fit against coordinate descent."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from dockstat.operators.encode import fit_encoding, model_rows, with_label
from dockstat.plans import specs, stations_sql, system_model
from tests.compare import assert_same, duck
from tests.test_models import _elastic_net


def test_system_days_join_the_three_system_tables(spark, sf001):
    sql = f"""
    WITH d AS ({stations_sql.SYSTEM_DAILY_DEMAND_SQL}), w AS ({stations_sql.DAILY_SYSTEM_WEATHER_SQL}),
         c AS ({stations_sql.BUILD_SYSTEM_CALENDAR_SQL})
    SELECT d.system_id, d.dteday, d.cnt, w.temp, w.weathersit, c.mnth, c.workingday
    FROM d JOIN w USING (system_id, dteday) JOIN c USING (system_id, dteday)
    """
    got = system_model.system_days(spark, sf001).select("system_id", "dteday", "cnt", "temp", "weathersit", "mnth",
                                                         "workingday")
    assert_same(got, duck(sf001), sql)


def test_system_model_matches_coordinate_descent(spark, sf001):
    spec = specs.FINAL_SPEC
    rows = with_label(model_rows(system_model.system_days(spark, sf001), spec), spec)
    enc = fit_encoding(rows, spec).transform(rows).select(vector_to_array("features").alias("x"), "label").toPandas()
    X, y = np.array(enc.x.tolist()), enc.label.to_numpy()
    b0, beta = _elastic_net(X, y, 1.0, 1.0)
    pred = b0 + X @ beta
    r2 = 1 - np.sum((y - pred) ** 2) / np.sum((y - y.mean()) ** 2)
    got = system_model.system_daily_model(spark, sf001).first()
    assert got.n == len(y)
    assert got.r2 == pytest.approx(r2, abs=1e-6)
    assert got.intercept == pytest.approx(b0, rel=1e-5)
