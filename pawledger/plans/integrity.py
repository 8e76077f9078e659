"""The clinic schema's integrity checks and table profiles over the raw tables.

Each job reports findings as rows; none of them fails on bad data. The rules
come from ``pawledger.schema.CLINIC_RULES``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawledger.functions.expressions import quarter
from pawledger.operators.checks import (null_counts, orphan_keys, range_failures, repeated_values, union_all,
                                        value_counts, width_violations)
from pawledger.schema import CLINIC_FOREIGN_KEYS, CLINIC_RULES, CLINIC_TABLES
from pawledger.sources.tables import ClinicTables

CHECKED_TABLES = ("clinic_owners", "patients", "price_list", "vet_staff")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rows per required column of the clinic schema, 0 included."""
    t = ClinicTables(spark, data_dir)
    return union_all([null_counts(t.table(name), name, CLINIC_RULES[name].required) for name in CHECKED_TABLES])


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (WHERE {column} IS NULL)::BIGINT"
    f" AS null_rows FROM {table}"
    for table in CHECKED_TABLES for column in CLINIC_RULES[table].required)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values held by two or more rows in key and unique columns.

    A key column reports repeated NULLs as one row; a unique column allows
    any number of NULLs.
    """
    t = ClinicTables(spark, data_dir)
    frames = []
    for name in CHECKED_TABLES:
        rules = CLINIC_RULES[name]
        df = t.table(name)
        frames += [repeated_values(df, name, c, nulls_repeat=True) for c in rules.key]
        frames += [repeated_values(df, name, c, nulls_repeat=False) for c in rules.unique]
    return union_all(frames)


def _unique_sql(table, column, nulls):
    cond = "" if nulls else f"WHERE {column} IS NOT NULL "
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS key_value, "
            f"count(*)::BIGINT AS occurrences FROM {table} {cond}GROUP BY {column} HAVING count(*) >= 2")


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    [_unique_sql(t, c, True) for t in CHECKED_TABLES for c in CLINIC_RULES[t].key]
    + [_unique_sql(t, c, False) for t in CHECKED_TABLES for c in CLINIC_RULES[t].unique])


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing the clinic's CHECK ranges (inclusive; NULL passes), 0 included.

    The visit check is on the derived calendar quarter of the visit date.
    """
    t = ClinicTables(spark, data_dir)
    frames = []
    for name in ("patients", "price_list", "vet_staff"):
        checks = {c: (F.col(c), lo, hi) for c, (lo, hi) in CLINIC_RULES[name].ranges.items()}
        frames.append(range_failures(t.table(name), name, checks))
    frames.append(range_failures(t.visit_log, "visit_log", {"quarter": (quarter("procedure_date"), 1, 4)}))
    return union_all(frames)


CHECK_RANGE_SQL = """
SELECT 'patients' AS table_name, 'age' AS column_name,
       count(*) FILTER (WHERE NOT (age BETWEEN 0 AND 19))::BIGINT AS failing_rows FROM patients
UNION ALL SELECT 'price_list', 'price', count(*) FILTER (WHERE NOT (price BETWEEN 5 AND 775))::BIGINT FROM price_list
UNION ALL SELECT 'vet_staff', 'overhours', count(*) FILTER (WHERE NOT (overhours BETWEEN 1 AND 100))::BIGINT
  FROM vet_staff
UNION ALL SELECT 'visit_log', 'quarter',
  count(*) FILTER (WHERE NOT (quarter(procedure_date) BETWEEN 1 AND 4))::BIGINT FROM visit_log
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child key values with no parent row, per foreign key, with their row counts."""
    t = ClinicTables(spark, data_dir)
    frames = [orphan_keys(t.table(child), child, child_col, t.table(parent), parent_col)
              for child, child_col, parent, parent_col in CLINIC_FOREIGN_KEYS]
    return union_all(frames).withColumnRenamed("table_name", "child_table")


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS column_name, CAST({cc} AS VARCHAR) AS key_value, count(*)::BIGINT AS rows"
    f" FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    f" GROUP BY {cc}"
    for c, cc, p, pc in CLINIC_FOREIGN_KEYS)


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values too long (characters) or too large (decimal widths after rounding), 0 included."""
    t = ClinicTables(spark, data_dir)
    frames = [width_violations(t.table(name), name, CLINIC_RULES[name].widths, CLINIC_RULES[name].decimals)
              for name in CHECKED_TABLES]
    return union_all(frames)


def _width_sql():
    parts = []
    for table in CHECKED_TABLES:
        rules = CLINIC_RULES[table]
        for column, width in rules.widths.items():
            parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                         f"count(*) FILTER (WHERE length({column}) > {width})::BIGINT AS violating_rows FROM {table}")
        for column, (p, s) in rules.decimals.items():
            parts.append(f"SELECT '{table}', '{column}', count(*) FILTER (WHERE abs(round({column}, {s})) >= "
                         f"{10 ** (p - s)})::BIGINT FROM {table}")
    return " UNION ALL ".join(parts)


CHECK_WIDTH_SQL = _width_sql()


def key_profile(spark: SparkSession, data_dir: str, table: str = "patients", column: str = "owner_id") -> DataFrame:
    """Rows per value of a candidate key column (NULL is a value), most frequent first."""
    return value_counts(ClinicTables(spark, data_dir).table(table), column)


KEY_PROFILE_SQL = """
SELECT CAST(owner_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM patients GROUP BY owner_id
ORDER BY rows DESC, value NULLS LAST
"""


def _table_profile(df: DataFrame, name: str) -> DataFrame:
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    meta = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"n{i}").alias("null_rows")) for i, f in enumerate(fields)])
    return counts.select(F.col("_rows").alias("rows"), F.explode(meta).alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", F.col("c.ordinal").cast("int").alias("ordinal"),
        "c.data_type", "rows", F.col("c.null_rows").cast("long").alias("null_rows"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's columns: type, position, row count and NULL count (one pass per table)."""
    t = ClinicTables(spark, data_dir)
    return union_all([_table_profile(t.table(name), name) for name in CLINIC_TABLES])


def _pretty_bytes(b):
    """Readable size: bytes below 10 kB, then kB, MB, GB, TB, each rounded half up."""
    units = [("kB", 1024), ("MB", 1024 ** 2), ("GB", 1024 ** 3), ("TB", 1024 ** 4)]
    expr = F.when(b < 10 * 1024, F.concat(b.cast("string"), F.lit(" bytes")))
    for i, (unit, size) in enumerate(units):
        limit = 10 * 1024 * size
        rounded = F.round(b.cast("decimal(38,4)") / F.lit(size)).cast("long").cast("string")
        cond = b < limit if i < len(units) - 1 else F.lit(True)
        expr = expr.when(cond, F.concat(rounded, F.lit(" " + unit)))
    return expr


def table_sizes(spark: SparkSession, data_dir: str, largest: int = 6, exclude: tuple[str, ...] = (),
                exclude_pattern: str | None = None) -> DataFrame:
    """Files, rows and storage bytes per table, a total row, and a size rank.

    All figures come from the files' metadata and footers; no column is read.
    ``size_rank`` marks the ``largest`` biggest tables by storage; the total row
    has none. Tables named in ``exclude`` or matching the regular expression
    ``exclude_pattern`` are left out of the listing and the total. A file
    without rows does not count.
    """
    t = ClinicTables(spark, data_dir)
    frames = []
    for name in CLINIC_TABLES:
        if name in exclude or (exclude_pattern and re.search(exclude_pattern, name)):
            continue
        files = (t.table(name).groupBy(F.col("_metadata.file_path"), F.col("_metadata.file_size").alias("bytes"))
                 .agg(F.count(F.lit(1)).alias("rows")))
        frames.append(files.agg(F.lit(name).alias("relation"), F.count(F.lit(1)).alias("files"),
                                F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                                F.coalesce(F.sum("bytes"), F.lit(0)).alias("storage_bytes")))
    per_table = union_all(frames)
    ranked = per_table.withColumn("size_rank", F.row_number().over(
        Window.orderBy(F.col("storage_bytes").desc(), F.col("relation"))))
    ranked = ranked.withColumn("size_rank", F.when(F.col("size_rank") <= largest, F.col("size_rank")))
    total = per_table.agg(F.lit("total").alias("relation"), F.sum("files").alias("files"),
                          F.sum("rows").alias("rows"), F.sum("storage_bytes").alias("storage_bytes"),
                          F.lit(None).cast("int").alias("size_rank"))
    out = ranked.unionByName(total)
    return out.withColumn("size", _pretty_bytes(F.col("storage_bytes"))).select(
        "relation", "files", "rows", "storage_bytes", "size", "size_rank")
