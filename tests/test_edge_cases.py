"""Small hand-built inputs for the behavioural traps of parsing, encoding, box plots and fits."""

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from dockstat.functions.columns import decode, strict_ln
from dockstat.operators import boxplot, profile
from dockstat.operators.encode import FeatureSpec, fit_encoding, with_label
from dockstat.operators.regression import fit, fit_quality
from dockstat.operators.tuning import best_point, cross_validate, grid
from dockstat.plans.exports import split_valid_exports
from dockstat.sources import lines as L

HEADER = "instant,dteday,season,yr,mnth,holiday,weekday,workingday,weathersit,temp,atemp,hum,windspeed,casual,registered,cnt"
GOOD = "1,2021-01-01,1,0,1,1,5,0,1,0.1,0.2,0.3,0.4,5,6,11"


def _lines(spark, texts):
    return spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(texts)], "file string, line_no long, line string")


def test_repeated_header_and_word_in_field_are_dropped_null_field_kept(spark):
    lines = _lines(spark, [HEADER, GOOD, HEADER, GOOD.replace("0.1", "instant"), GOOD.replace("0.4", "")])
    kept = lines.filter(~L.has_field(L.raw_fields(F.col("line")), "instant")).select("line_no").collect()
    assert [r.line_no for r in kept] == [2, 5]


def test_bad_numbers_strict_quarantines_lenient_nulls(spark):
    lines = _lines(spark, [HEADER, GOOD, GOOD.replace("0.3", "x"), GOOD.replace(",5,6", ",,6"), "", '"1",2021-01-02,1,0,1,0,6,0,1,0.1,0.2,0.3,0.4,5,6,11\r'])
    valid, quarantine = split_valid_exports(lines)
    assert sorted(r.line_no for r in valid.collect()) == [2, 6]
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {3: "hum:not_a_number", 4: "casual:blank"}
    fields = lines.filter(F.col("line_no") == 3).select(L.clean_fields(F.col("line")).alias("f"))
    assert fields.select(L.parse_decimal(F.col("f")[11]).alias("v")).first().v is None


def _codes(spark, values):
    return spark.createDataFrame([(float(v), float(i)) for i, v in enumerate(values)], "c double, x double")


def test_binary_flag_gets_one_slot_that_is_one_for_zero(spark):
    spec = FeatureSpec(label="x", categoricals=("c",))
    rows = _codes(spark, [0, 1])
    enc = fit_encoding(rows, spec).transform(rows).select("c", vector_to_array("features").alias("v"))
    assert {r.c: r.v for r in enc.collect()} == {0.0: [1.0], 1.0: [0.0]}


def test_one_based_codes_not_rebased_give_empty_slot(spark):
    spec = FeatureSpec(label="x", categoricals=("c",))
    rows = _codes(spark, [1, 2, 3])
    enc = fit_encoding(rows, spec).transform(rows).select("c", vector_to_array("features").alias("v"))
    assert {r.c: r.v for r in enc.collect()} == {1.0: [0.0, 1.0, 0.0], 2.0: [0.0, 0.0, 1.0], 3.0: [0.0, 0.0, 0.0]}


def test_unseen_level_fails(spark):
    spec = FeatureSpec(label="x", categoricals=("c",))
    model = fit_encoding(_codes(spark, [1, 2, 3]), spec)
    with pytest.raises(Exception):
        model.transform(_codes(spark, [4])).collect()


def test_exact_line_and_unclipped_negative_prediction(spark):
    rows = spark.createDataFrame([(float(x), 3.0 + 2.0 * x) for x in range(6)], "x double, y double")
    spec = FeatureSpec(label="y", numerics=("x",))
    model = fit(with_label(rows, spec), spec, 0.0, 0.0)
    assert model.intercept == pytest.approx(3.0, abs=1e-9)
    assert model.coefficients == pytest.approx([2.0], abs=1e-9)
    q = fit_quality(model.transform(with_label(rows, spec)), model.p).first()
    assert q.r2 == pytest.approx(1.0, abs=1e-12)
    neg = model.transform(spark.createDataFrame([(-5.0,)], "x double")).first().prediction
    assert neg == pytest.approx(-7.0, abs=1e-9)


def test_tied_grid_first_point_wins(spark):
    # A made-up linear series with a little noise for a two-fold search.
    data = [(float(x), 1.0 + 0.5 * x + (0.3 if x % 3 == 0 else -0.1), x % 2) for x in range(40)]
    rows = spark.createDataFrame(data, "x double, y double, fold int")
    spec = FeatureSpec(label="y", numerics=("x",))
    encoded = fit_encoding(rows, spec).transform(with_label(rows, spec)).cache()
    points = grid([0.0], [0.0, 0.5, 1.0])
    results = cross_validate(encoded, "fold", 2, points)
    assert len({r["mean_r2"] for r in results}) == 1
    assert best_point(results)["elastic_net_param"] == 0.0


def _values(spark, vs):
    return spark.createDataFrame([("g", float(v)) for v in vs], "g string, v double")


def test_quartiles_interpolate_linearly(spark):
    r = boxplot.box_stats(_values(spark, [1, 2, 4, 9, 20, 21]), ["g"], "v").first()
    assert (r.q1, r.median, r.q3) == (2.5, 6.5, 17.25)


def test_outlier_box_and_whiskers(spark):
    r = boxplot.box_stats(_values(spark, [1, 2, 3, 4, 100]), ["g"], "v").first()
    assert (r.q1, r.q3, r.whisker_lo, r.whisker_hi, r.outliers) == (2.0, 4.0, 1.0, 4.0, 1)
    out = boxplot.box_outliers(_values(spark, [1, 2, 3, 4, 100]), ["g"], "v").collect()
    assert [(o.v, o.side) for o in out] == [(100.0, "high")]


def test_clamped_whisker(spark):
    r = boxplot.box_stats(_values(spark, [0, 0, 0, 100]), ["g"], "v").first()
    assert (r.q3, r.whisker_hi, r.outliers) == (25.0, 25.0, 1)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "a double, b double")
    r = profile.feature_correlation(df, ["a", "b"]).first()
    assert r.corr is None and r.n == 5


def test_correlation_uses_rows_where_both_are_present(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (None, 1.0), (4.0, 8.5)], "a double, b double")
    r = profile.feature_correlation(df, ["a", "b"]).first()
    xs, ys = [1.0, 2.0, 4.0], [2.0, 4.0, 8.5]
    mx, my = sum(xs) / 3, sum(ys) / 3
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    want = cov / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert r.n == 3 and r.corr == pytest.approx(want, rel=1e-12)


def test_partial_mapping_passes_codes_through(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "c int")
    got = [r.l for r in df.select(decode(F.col("c"), {1: "a"}).alias("l")).collect()]
    assert got == ["a", "2", None]


def test_non_positive_label_fails(spark):
    df = spark.createDataFrame([(3,), (0,)], "cnt long")
    with pytest.raises(Exception, match="non-positive"):
        df.select(strict_ln(F.col("cnt"), "cnt")).collect()


def test_equal_width_bins_put_maximum_in_last_bin_and_constant_in_null(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [0, 5, 10]] + [("b", 2.0), ("b", 2.0)], "g string, x double")
    got = sorted((r.g, r.x, r.bin) for r in profile.equal_width_bins(df, "g", "x").collect())
    assert got == [("a", 0.0, 1), ("a", 5.0, 6), ("a", 10.0, 10), ("b", 2.0, None), ("b", 2.0, None)]


def test_type_inference_edges(spark):
    # Made-up export fields: 64-bit overflow, an impossible date, exponents and blanks.
    rows = [(["9223372036854775807", "2021-02-28", "1e3", "", "7"],),
            (["9223372036854775808", "2021-02-30", "2.5", "", "x"],)]
    df = spark.createDataFrame(rows, "fields array<string>")
    got = {r.column: (r.inferred_type, r.blanks) for r in L.infer_types(df, ["a", "b", "c", "d", "e"]).collect()}
    assert got == {"a": ("double", 0), "b": ("string", 0), "c": ("double", 0), "d": ("string", 2),
                   "e": ("string", 0)}


def test_lenient_parse_keeps_row_and_nulls_bad_fields(spark):
    fields = F.array(*[F.lit(v) for v in ["12", "NA", "-", "n/a", "2021-13-01", " 3"]])
    row = spark.range(1).select(L.parse_int(fields[0]).alias("a"), L.parse_int(fields[1]).alias("b"),
                                L.parse_decimal(fields[2]).alias("c"), L.parse_decimal(fields[3]).alias("d"),
                                L.parse_date(fields[4]).alias("e"), L.parse_int(fields[5]).alias("f")).first()
    assert tuple(row) == (12, None, None, None, None, None)
