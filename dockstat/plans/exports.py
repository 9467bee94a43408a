"""Jobs over raw daily CSV exports held as text lines (table ``day_lines``: file, line_no, line).

Every export has the 16-column daily layout below. Files may repeat their header
mid-file, and data lines may carry blanks, placeholders (x, NA, n/a, -), quoted
values, stray white space or carriage returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.session import job_folder
from dockstat.sources import lines as L
from dockstat.sources.tables import read_table

# The daily export layout, in file order, with the types of a strict load.
DAILY_EXPORT_SCHEMA = T.StructType([
    T.StructField("instant", T.LongType()), T.StructField("dteday", T.DateType()),
    T.StructField("season", T.IntegerType()), T.StructField("yr", T.IntegerType()),
    T.StructField("mnth", T.IntegerType()), T.StructField("holiday", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()), T.StructField("workingday", T.IntegerType()),
    T.StructField("weathersit", T.IntegerType()), T.StructField("temp", T.DoubleType()),
    T.StructField("atemp", T.DoubleType()), T.StructField("hum", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()), T.StructField("casual", T.LongType()),
    T.StructField("registered", T.LongType()), T.StructField("cnt", T.LongType()),
])
HEADER_TOKEN = "instant"
N_FIELDS = len(DAILY_EXPORT_SCHEMA.fields)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "day_lines")


def _data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines without a (cleaned) header field, with their cleaned fields."""
    fields = L.clean_fields(F.col("line"))
    return lines.filter(~L.is_empty_line(F.col("line"))).withColumn("fields", fields) \
        .filter(~L.has_field(F.col("fields"), HEADER_TOKEN))


def drop_header_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with no raw comma-separated field equal to ``instant`` (repeated headers included)."""
    lines = _lines(spark, base_dir)
    return lines.filter(~L.has_field(L.raw_fields(F.col("line")), HEADER_TOKEN)).select("file", "line_no", "line")


def read_export_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's column names from its first line."""
    return L.header_names(_lines(spark, base_dir))


def infer_export_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type of each export column inferred from all data values, with its count of blanks."""
    data = _data_lines(_lines(spark, base_dir)).filter(F.size("fields") == N_FIELDS)
    return L.infer_types(data, DAILY_EXPORT_SCHEMA.fieldNames())


def cast_exports_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every 16-field data line; a blank or unparsable field becomes null, the row stays."""
    data = _data_lines(_lines(spark, base_dir)).filter(F.size("fields") == N_FIELDS)
    return data.select("file", "line_no", *L.typed_columns(F.col("fields"), DAILY_EXPORT_SCHEMA))


def validate_exports_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field (or field count) that would make a strict typed load fail; no rows means the load succeeds."""
    data = _data_lines(_lines(spark, base_dir))
    wrong_count = data.filter(F.size("fields") != N_FIELDS).select(
        "file", "line_no", F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("value"),
        F.lit("field_count").alias("problem"))
    bad = data.filter(F.size("fields") == N_FIELDS) \
        .select("file", "line_no", F.explode(L.field_problems(F.col("fields"), DAILY_EXPORT_SCHEMA)).alias("p")) \
        .select("file", "line_no", "p.column", "p.value", "p.problem")
    return bad.unionByName(wrong_count)


def split_valid_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantined lines with a reason) of raw export lines.

    Empty lines and header lines (a cleaned field exactly ``instant``) are dropped.
    A line is valid when it has 16 fields that all parse under the strict schema.
    """
    fields = L.clean_fields(F.col("line"))
    data = lines.filter(~L.is_empty_line(F.col("line"))).withColumn("fields", fields) \
        .filter(~L.has_field(F.col("fields"), HEADER_TOKEN))
    problems = L.field_problems(F.col("fields"), DAILY_EXPORT_SCHEMA)
    reason = F.when(F.size("fields") != N_FIELDS, F.concat(F.lit("field_count="), F.size("fields").cast("string"))) \
        .when(F.size(problems) > 0,
              F.concat_ws(";", F.transform(problems, lambda p: F.concat(p["column"], F.lit(":"), p["problem"]))))
    checked = data.withColumn("reason", reason)
    valid = checked.filter(F.col("reason").isNull()) \
        .select("file", "line_no", *L.typed_columns(F.col("fields"), DAILY_EXPORT_SCHEMA))
    quarantine = checked.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return valid, quarantine


def ingest_daily_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed daily table from raw export lines; invalid lines go to a quarantine table with a reason.

    Writes both tables (Parquet) under a fresh run folder and returns the valid rows.
    """
    valid, quarantine = split_valid_exports(_lines(spark, base_dir))
    out = job_folder(spark, "ingest_daily_exports")
    valid.write.mode("errorifexists").parquet(f"{out}/daily")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.schema(valid.schema).parquet(f"{out}/daily")
