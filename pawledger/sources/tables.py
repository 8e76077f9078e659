"""Reading the clinic's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.schema import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one clinic table from ``data_dir`` as Parquet under its declared schema.

    The schema is given to the reader, so no file footer decides a type, and
    Catalyst still prunes columns and pushes filters into the scan.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


class ClinicTables:
    """Lazy accessors for the seven clinic tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
