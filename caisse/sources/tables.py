"""Reading the raw tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns a plan needs reach the scan: Catalyst prunes the rest and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("sale_docs", "customer_docs", "landed_csv", "seed_json", "stored_files",
              "report_docs")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def sale_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_docs")


def customer_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_docs")


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as an append-only stream of Parquet files.

    A table stored as a folder is streamed as it is; a table stored as one
    file is streamed from the tables folder, filtered to that file's name
    (the file stream source only watches folders).
    """
    path = table_path(tables_dir, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
