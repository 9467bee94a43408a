"""Delimited-file sources: strict typed scans, header scans and type-inferring scans.

``csv_scan`` reads headerless or headed CSV with an explicit schema and fails
on malformed input; ``csv_header_scan`` takes names from the first line and keeps
every field as text; ``csv_infer_scan`` infers types from the data (one extra
pass over the files, so prefer an explicit schema for large inputs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.session import job_folder
from dockstat.sources.tables import read_table


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Typed scan; any field that does not parse fails the job (blank fields become null)."""
    return spark.read.csv(path, schema=schema, header=header, mode="FAILFAST")


def csv_header_scan(spark: SparkSession, path: str) -> DataFrame:
    """Column names from the first line; all columns are strings."""
    return spark.read.csv(path, header=True, inferSchema=False)


def csv_infer_scan(spark: SparkSession, path: str) -> DataFrame:
    """Column names from the first line and types inferred from all values."""
    return spark.read.csv(path, header=True, inferSchema=True)


def csv_export_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export station_days as headed CSV, read it back three ways and report what each scan saw.

    One row per column: the strict scan's type, the inferred type, the header
    name, and whether the strictly typed values equal the source values in every row.
    """
    days = read_table(spark, base_dir, "station_days")
    path = f"{job_folder(spark, 'csv_export_roundtrip')}/station_days_csv"
    days.write.mode("errorifexists").option("header", "true").option("dateFormat", "yyyy-MM-dd").csv(path)
    strict = csv_scan(spark, path, days.schema, header=True)
    inferred = csv_infer_scan(spark, path)
    names = csv_header_scan(spark, path).columns
    left = days.select(*[F.col(c).alias(f"a_{c}") for c in days.columns])
    right = strict.select(*[F.col(c).alias(f"b_{c}") for c in days.columns])
    diff = left.join(right, F.col("a_instant").eqNullSafe(F.col("b_instant")), "full_outer")
    same = diff.agg(*[F.min(F.when(F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), 1).otherwise(0))
                    .alias(c) for c in days.columns]).first().asDict()
    rows = [(c, i + 1, names[i], strict.schema[c].dataType.simpleString(),
             inferred.schema[names[i]].dataType.simpleString(), bool(same[c]))
            for i, c in enumerate(days.columns)]
    return spark.createDataFrame(rows, "column string, position int, header_name string, strict_type string, "
                                       "inferred_type string, values_equal boolean")
