"""Continuous typing and validation of landed sales lines.

Landed lines arrive as an append-only stream of files. Each micro-batch is
typed by position and validated; valid rows are appended to the valid-sales
table and every other line, unchanged, to the quarantine table. Both are
file sinks with their own checkpoint and commit log, so a restarted query
neither loses nor repeats a line, and readers see only committed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators.quality import sale_reject_reason
from caisse.session import new_work_dir
from caisse.sources.landed import landed_sales
from caisse.sources.tables import read_table_stream
from caisse.streaming.reports import Trigger

LANDED_SCHEMA = "file_name string, line string"


@dataclass
class SinkTables:
    root: str

    @property
    def valid(self) -> str:
        return f"{self.root}/valid_sales"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_sinks(lines: DataFrame, tables: SinkTables, trigger: Trigger = Trigger()) -> list:
    """Start the valid-sales and quarantine file sinks; returns both queries."""
    typed = landed_sales(lines, keep_line=True).withColumn("reason", sale_reject_reason())
    valid = typed.where(F.col("reason").isNull()).drop("reason", "line")
    rejected = typed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    queries = []
    for df, path, name in ((valid, tables.valid, "valid"), (rejected, tables.quarantine, "quarantine")):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", tables.checkpoint(name)))
        queries.append(trigger.apply(writer).start())
    return queries


def drain(queries: list) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def streaming_valid_sales_sink(spark: SparkSession, tables_dir: str,
                               out_root: str | None = None) -> DataFrame:
    """Type and validate the landed sales lines as a stream; returns the
    final contents of the valid-sales table."""
    tables = SinkTables(out_root or new_work_dir(spark, "stream-valid-sales"))
    lines = read_table_stream(spark, tables_dir, "landed_csv", LANDED_SCHEMA)
    drain(start_sinks(lines, tables))
    return spark.read.parquet(tables.valid)
