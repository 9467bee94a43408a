"""Checks of the modelling chain on demand views with a planted signal, derived from order lines.

The views turn ``lineitem`` into a daily (or per-row) demand table whose count is
a known linear function of calendar flags and "weather" measures plus noise, with
temperature x wind speed as the only true interaction. Fitting them shows whether
the chain recovers what was planted. The per-row view grows with ``lineitem`` and
serves as the scaling benchmark of the least-squares fit.

Integer parts (T, H, W, S, K) are computed as integers so the views are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.calendar import weekday, workingday
from dockstat.functions.columns import drop_incomplete
from dockstat.operators.encode import FeatureSpec, with_label
from dockstat.operators.partitioning import working_set
from dockstat.operators.regression import fit_and_score
from dockstat.plans.specs import CODE_OFFSETS, PAIR_TERMS
from dockstat.sources.tables import read_table

BASE_YEAR = 1995
# Fixed-date holidays of the planted calendar as (month, day): Jan 1, Jul 4, Nov 11, Dec 25.
PLANTED_HOLIDAYS = ((1, 1), (7, 4), (11, 11), (12, 25))

DAY_SPEC = FeatureSpec(label="cnt", categoricals=("yr", "mnth", "weekday", "weathersit"),
                       numerics=("temp", "hum", "windspeed"), products=(("tw", ("temp", "windspeed")),),
                       offsets=CODE_OFFSETS)
ROW_SPEC = FeatureSpec(label="cnt", categoricals=("yr", "workingday", "weathersit"),
                       numerics=("temp", "hum", "windspeed"), products=PAIR_TERMS, offsets=CODE_OFFSETS)


def _holiday(day: Column) -> Column:
    cond = F.lit(False)
    for m, d in PLANTED_HOLIDAYS:
        cond = cond | ((F.month(day) == m) & (F.dayofmonth(day) == d))
    return F.when(cond, 1).otherwise(0)


def _finish(df: DataFrame, t: Column, h: Column, w: Column, s: Column, k: Column) -> DataFrame:
    """Calendar flags, weather measures and the planted count from the integer parts."""
    d = F.col("dteday")
    out = df.select("dteday", t.alias("T"), h.alias("H"), w.alias("W"), s.alias("S"), k.alias("K"))
    wd = weekday(d)
    hol = _holiday(d)
    ws = F.when(F.col("S") < 6, 1).when(F.col("S") < 9, 2).otherwise(3)
    out = out.withColumns({
        "yr": (F.year(d) - BASE_YEAR).cast("int"), "mnth": F.month(d).cast("int"), "weekday": wd,
        "holiday": hol.cast("int"), "workingday": workingday(wd, hol), "weathersit": ws.cast("int"),
        "temp": F.col("T").cast("double") / 1000.0, "hum": F.col("H").cast("double") / 1000.0,
        "windspeed": F.col("W").cast("double") / 1000.0})
    cnt = (F.col("K") + 4000 + 300 * F.col("yr") + 200 * F.col("workingday") - 400 * (F.col("weathersit") - 1)
           + 4 * F.col("T") - F.col("H") - 2 * F.col("W") + F.expr("(T * W) div 500"))
    return out.withColumn("cnt", cnt.cast("bigint"))


def demand_day_view(lineitem: DataFrame) -> DataFrame:
    """Order lines grouped by ship date into a daily demand table with a planted signal."""
    lines = lineitem.filter(F.col("l_shipdate").isNotNull()).withColumn("dteday", F.to_date("l_shipdate"))
    g = lines.groupBy("dteday").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("l_quantity").cast("bigint")).alias("q"),
        F.sum(F.round(100 * F.col("l_discount")).cast("bigint")).alias("dsc"),
        F.sum(F.round(100 * F.col("l_tax")).cast("bigint")).alias("tax"),
        F.sum("l_suppkey").alias("supp"), F.sum("l_orderkey").alias("ordk"))
    return _finish(g, F.expr("(20 * q) div n"), F.expr("(100 * dsc) div n"), F.expr("(125 * tax) div n"),
                   F.pmod(F.col("supp"), F.lit(10)), F.pmod(F.col("ordk"), F.lit(1000)))


ROW_INPUTS = ("l_shipdate", "l_quantity", "l_discount", "l_tax", "l_suppkey", "l_orderkey")


def demand_row_view(lineitem: DataFrame) -> DataFrame:
    """One planted demand row per order line (no grouping), so the view grows with the table.

    Lines missing any input are left out; the null test reaches the Parquet scan.
    """
    complete = drop_incomplete(lineitem, ROW_INPUTS)
    lines = complete.withColumn("dteday", F.to_date("l_shipdate"))
    return _finish(lines, (20 * F.col("l_quantity")).cast("bigint"),
                   (100 * F.round(100 * F.col("l_discount"))).cast("bigint"),
                   (125 * F.round(100 * F.col("l_tax"))).cast("bigint"),
                   F.pmod(F.col("l_suppkey"), F.lit(10)), F.pmod(F.col("l_orderkey"), F.lit(1000)))


def _rows(view: DataFrame, spec: FeatureSpec, spread_rows: bool) -> DataFrame:
    """Model rows of a view, pruned to the spec's columns and the label, persisted for the fit's passes."""
    rows = with_label(drop_incomplete(view, [*spec.used_columns, "cnt"]), spec).select(*spec.used_columns, "label")
    return working_set(rows, spread_rows)


def planted_demand_day_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, p, r2 and adjusted r2 of least squares on the daily planted view."""
    rows = _rows(demand_day_view(read_table(spark, base_dir, "lineitem")), DAY_SPEC, spread_rows=True)
    _, q = fit_and_score(rows, DAY_SPEC)
    rows.unpersist()
    return spark.createDataFrame([(q["n"], q["p"], q["r2"], q["r2_adj"])], "n bigint, p int, r2 double, r2_adj double")


def planted_demand_row_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recovered weather weights (temp, hum, windspeed and the three products) and r2 on the per-row view."""
    rows = _rows(demand_row_view(read_table(spark, base_dir, "lineitem")), ROW_SPEC, spread_rows=False)
    model, q = fit_and_score(rows, ROW_SPEC)
    r2 = q["r2"]
    rows.unpersist()
    weights = {var: w for (_, var, lvl), w in zip(model.slots, model.coefficients) if lvl is None}
    terms = ["temp", "hum", "windspeed", "th", "tw", "hw"]
    return spark.createDataFrame([(t, weights[t], r2) for t in terms], "term string, coefficient double, r2 double")
