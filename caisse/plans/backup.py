"""Backing up the collections as one JSON-array file each, and restoring from such files.

An exported array has one document a line. A line break inside a text is
escaped in JSON, so Spark can cut the file at any line and many tasks read one
array, however large it is.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caisse.plans.batch_raw import json_array_lines
from caisse.schemas import CUSTOMER_DOCS, SALE_DOCS
from caisse.session import new_work_dir
from caisse.sources.sinks import read_array_lines
from caisse.sources.store import ReportArea, VersionedFolder, collection
from caisse.sources.tables import customer_docs, sale_docs

COLLECTIONS = {"sales": SALE_DOCS, "customers": CUSTOMER_DOCS}


def _join_parts(folder: VersionedFolder, version: str, target: str) -> bool:
    """Join the parts of an array into the one file ``target``; False where the
    file system cannot join files."""
    fs, whole = folder._fs_path(f"{version}/_whole")
    if fs.getUri().getScheme() == "file":
        # only the view without checksums joins local files
        fs = fs.getRawFileSystem()

    def written(name: str, text: str = "") -> JavaObject:
        path = folder._fs_path(f"{version}/{name}")[1]
        out = fs.create(path)
        out.write(bytearray(text.encode()))
        out.close()
        return path

    pieces = []
    for number, (name, _) in enumerate(sorted(f for f in folder.files(version) if f[1])):
        pieces += [written(f"_before-{number}", ",\n" if number else "[\n"), folder._fs_path(f"{version}/{name}")[1]]
    if not pieces:
        return True
    pieces.append(written("_end", "]\n"))
    paths = folder.spark.sparkContext._gateway.new_array(folder.spark._jvm.org.apache.hadoop.fs.Path, len(pieces))
    for number, piece in enumerate(pieces):
        paths[number] = piece
    try:
        fs.concat(written("_whole"), paths)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "UnsupportedOperationException":
            raise
        return False
    if not fs.rename(whole, folder._fs_path(target)[1]):
        raise RuntimeError(f"could not move the export to {target}")
    return True


def write_array_file(docs: DataFrame, path: str) -> None:
    """Write all documents as one JSON array into the one file ``path``.

    Many tasks write a part each and the file system joins the parts. Where it
    cannot, a single task streams all rows, never holding more than a batch.
    """
    folder = VersionedFolder(docs.sparkSession, f"{path}.parts")
    version = folder.replace(json_array_lines(docs, brackets=False), "text", maxRecordsPerFile=0)
    joined = _join_parts(folder, version, path)
    folder.remove_version(version)
    if joined:
        return
    version = folder.replace(json_array_lines(docs.coalesce(1)), "text", maxRecordsPerFile=0)
    fs, target = folder._fs_path(path)
    for name, size in folder.files(version):
        if size and not fs.rename(folder._fs_path(f"{version}/{name}")[1], target):
            raise RuntimeError(f"could not move the export to {path}")
    folder.remove_version(version)


def read_array_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents of a JSON-array file (see :func:`read_array_lines`). A
    missing file or one of zero bytes fails at once."""
    fs, target = VersionedFolder(spark, path)._fs_path(path)
    if not fs.exists(target) or fs.getFileStatus(target).getLen() == 0:
        raise RuntimeError(f"export {path} is missing or empty")
    return read_array_lines(spark, path, schema)


def export_collections(docs: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Export each collection to ``data/<name>.json`` in one set, which replaces
    earlier exports under ``root`` once it is complete. Returns the files' paths."""
    spark = next(iter(docs.values())).sparkSession
    with ReportArea(spark, root, "exports").new_set() as target:
        for name, frame in docs.items():
            write_array_file(frame, f"{target}/data/{name}.json")
    return {name: f"{target}/data/{name}.json" for name in docs}


def restore_collections(spark: SparkSession, exports: dict[str, str], root: str) -> dict[str, DataFrame]:
    """Load the sales and customers collections under ``root`` from exported
    files, in place of what they hold; fail if one is left without rows."""
    documents = {name: read_array_file(spark, path, COLLECTIONS[name]) for name, path in exports.items()}
    for name, frame in documents.items():
        if frame.isEmpty():
            raise RuntimeError(f"export {exports[name]} holds no document of {name}")
    for name, frame in documents.items():
        collection(spark, root, name).replace(frame)
    return {name: collection(spark, root, name).read() for name in exports}


def collections_restore(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Export both collections and restore a store from the files alone: one row
    per restored document, with its collection."""
    root = out_root or new_work_dir(spark, "backup")
    exports = export_collections({"sales": sale_docs(spark, tables_dir).select(*SALE_DOCS.names),
                                  "customers": customer_docs(spark, tables_dir).select(*CUSTOMER_DOCS.names)}, root)
    restored = restore_collections(spark, exports, f"{root}/restored")
    sales, customers = (restored[name].withColumn("collection", F.lit(name)) for name in COLLECTIONS)
    return sales.unionByName(customers, allowMissingColumns=True).select(
        "collection", *SALE_DOCS.names, "name", "email", "city", "age")


COLLECTIONS_RESTORE_SQL = """
SELECT 'sales' AS collection, _id, id, product, quantity, price, date, customer_id,
       NULL AS name, NULL AS email, NULL AS city, NULL AS age FROM sale_docs
UNION ALL
SELECT 'customers', _id, id, NULL, NULL, NULL, NULL, NULL, name, email, city, age FROM customer_docs
"""
