"""Writers and read-back for CSV reports and JSON-array exports.

Two CSV dialects are written:

* ``quoted`` (the collection job): a header line; values holding a comma,
  quote or line break are enclosed in double quotes with inner quotes
  doubled; null is an empty field and empty text is ``""``. White space is
  never trimmed.
* ``plain`` (the validated batch job): no header, no quoting, fields joined
  by commas exactly as they are; null is an empty field.

Collections and staged files are replaced through a new committed version,
reports are published in sets (see :mod:`caisse.sources.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caisse.sources.store import VersionedFolder

QUOTED_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

QUOTED_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # An unquoted empty field reads as this marker and so as null; a quoted
    # empty field ("") reads as empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "mode": "FAILFAST",
}


def save_quoted_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV with quoting into a new folder."""
    df.write.options(**QUOTED_CSV).csv(path)


def save_plain_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless, unquoted comma-separated lines into a new
    folder, its files named part-r-00000 and so on, as readers expect them."""
    plain_line(df).write.text(path)
    jvm = df.sparkSession._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    names = sorted(f.getPath().getName() for f in fs.listStatus(folder))
    for number, name in enumerate(n for n in names if n.startswith("part-")):
        fs.rename(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}"),
                  jvm.org.apache.hadoop.fs.Path(f"{path}/part-r-{number:05d}"))


def write_quoted_csv(df: DataFrame, folder: VersionedFolder) -> str:
    """Write ``df`` as header CSV with quoting; returns the version path."""
    return folder.replace(df, "csv", **QUOTED_CSV)


def read_quoted_csv(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read header CSV written by :func:`write_quoted_csv`, quotes honoured."""
    return spark.read.options(**QUOTED_CSV_READ).schema(schema).csv(path)


def plain_line(df: DataFrame) -> DataFrame:
    """One ``value`` column: the row's fields as text joined by commas."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(",", *fields).alias("value"))


def read_plain_csv(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read headerless unquoted lines back by position into ``schema``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split("value", ",", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.nullif(F.get(parts, i), F.lit(""))
        cols.append(raw.try_cast(field.dataType).alias(field.name)
                    if field.dataType.typeName() != "string" else raw.alias(field.name))
    return lines.select(*cols)


def read_array_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents of JSON-array files that have each document on a line of
    its own, so that many tasks read one file, however large it is.

    Brackets and commas may stand before or after a document or on their own
    lines. A line that holds anything else, such as part of a document, fails
    the read.
    """
    document = F.btrim("value", F.lit("[], \t\r\ufeff"))
    return (spark.read.option("lineSep", "\n").text(path).select(document.alias("json")).where("json != ''")
            .select(F.from_json("json", schema, {"mode": "FAILFAST"}).alias("doc")).select("doc.*"))
