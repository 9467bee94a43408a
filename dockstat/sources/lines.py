"""Raw delimited export lines: split, clean, detect headers, type and validate fields.

Input is a DataFrame of text lines ``(file, line_no, line)``. Everything is a
per-line expression over a ``split`` array, so lines stream through one narrow
stage with no shuffle; only type inference aggregates, in one pass for all columns.

Field cleaning: a trailing carriage return and white space around the field are
removed, then a field wrapped in double quotes loses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def raw_fields(line: Column) -> Column:
    """Fields split on every comma, unchanged (quotes are not special)."""
    return F.split(line, ",", -1)


def clean(field: Column) -> Column:
    trimmed = F.regexp_replace(field, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r'^"(.*)"$', "$1")


def clean_fields(line: Column) -> Column:
    return F.transform(raw_fields(line), clean)


def has_field(fields: Column, token: str) -> Column:
    """True when any field equals ``token`` exactly (never null)."""
    return F.coalesce(F.array_contains(fields, F.lit(token)), F.lit(False))


def is_empty_line(line: Column) -> Column:
    return F.coalesce(F.regexp_replace(line, r"\s+", "") == "", F.lit(True))


def parse_int(field: Column, dtype: str = "bigint") -> Column:
    return F.when(field.rlike(INT_PATTERN), field.try_cast(dtype))


def parse_decimal(field: Column) -> Column:
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def parse_date(field: Column) -> Column:
    return F.when(field.rlike(DATE_PATTERN), F.try_to_date(field, "yyyy-MM-dd"))


def parse(field: Column, dtype: T.DataType) -> Column:
    """Typed value of a cleaned field, or null when it is blank or does not parse."""
    if isinstance(dtype, T.DateType):
        return parse_date(field)
    if isinstance(dtype, T.DoubleType):
        return parse_decimal(field)
    if isinstance(dtype, T.IntegerType):
        return parse_int(field, "int")
    return parse_int(field, "bigint")


def typed_columns(fields: Column, schema: T.StructType) -> list[Column]:
    """One parsed column per schema field, by position in the cleaned field array."""
    return [parse(fields[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def field_problems(fields: Column, schema: T.StructType) -> Column:
    """Array of structs (column, value, problem) for every field a strict load would reject."""
    items = []
    for i, f in enumerate(schema.fields):
        v = fields[i]
        kind = "not_a_date" if isinstance(f.dataType, T.DateType) else "not_a_number"
        problem = F.when(v == "", F.lit("blank")).when(parse(v, f.dataType).isNull(), F.lit(kind))
        items.append(F.struct(F.lit(f.name).alias("column"), v.alias("value"), problem.alias("problem")))
    return F.filter(F.array(*items), lambda s: s["problem"].isNotNull())


def header_names(lines: DataFrame) -> DataFrame:
    """(file, position, name) from each file's first line; names trimmed, quotes kept."""
    first = lines.filter(F.col("line_no") == 1)
    trimmed = F.transform(raw_fields(F.col("line")), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return first.select("file", F.posexplode(trimmed).alias("pos", "name")) \
        .select("file", (F.col("pos") + 1).cast("int").alias("position"), "name")


def infer_types(fields_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """(column, position, inferred_type, blanks) over every row's cleaned ``fields`` array, one pass.

    A column is int if every non-empty value is a whole number that fits 64 bits,
    else double if every one is a decimal number, else date if every one is an ISO
    date, else string; a column without non-empty values is string.
    """
    aggs = []
    for i, _ in enumerate(names):
        v = F.col("fields")[i]
        present = v != ""
        aggs += [
            F.count(F.when(v == "", 1)).alias(f"b{i}"),
            F.count(F.when(present, 1)).alias(f"n{i}"),
            F.count(F.when(present & parse_int(v).isNull(), 1)).alias(f"xi{i}"),
            F.count(F.when(present & parse_decimal(v).isNull(), 1)).alias(f"xd{i}"),
            F.count(F.when(present & parse_date(v).isNull(), 1)).alias(f"xt{i}"),
        ]
    wide = fields_df.agg(*aggs)
    rows = []
    for i, name in enumerate(names):
        kind = (F.when(F.col(f"n{i}") == 0, "string").when(F.col(f"xi{i}") == 0, "int")
                .when(F.col(f"xd{i}") == 0, "double").when(F.col(f"xt{i}") == 0, "date").otherwise("string"))
        rows.append(F.struct(F.lit(name).alias("column"), F.lit(i + 1).alias("position"),
                             kind.alias("inferred_type"), F.col(f"b{i}").cast("bigint").alias("blanks")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
