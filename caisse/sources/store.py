"""Versioned folders: collections and report folders replaced atomically.

A stored collection or report folder is a directory of committed Spark
writes (``v<millis>-<nonce>-base`` or ``-append``). Each write goes to a new
sub-folder; Spark's output committer drops ``_SUCCESS`` there only when the
whole job has committed, so a failed or running write is never read.

* replace: add a ``base`` version; readers see it and nothing before it.
* append:  add an ``append`` version; readers see the last base plus every
           later append.

Earlier versions stay on disk and a failed replace leaves the previous contents
served. A long run may remove old versions that it wrote itself.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BASE, APPEND = "base", "append"


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: set[str] = set()

    # -- file system -------------------------------------------------------
    def _fs_path(self, p: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _committed(self, version: str) -> bool:
        fs, jpath = self._fs_path(f"{self.path}/{version}/_SUCCESS")
        return fs.exists(jpath)

    def versions(self) -> list[str]:
        """Committed versions, oldest first."""
        return [n for n in self._names() if self._committed(n)]

    def _names(self) -> list[str]:
        fs, jpath = self._fs_path(self.path)
        if not fs.exists(jpath):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                      if st.isDirectory() and st.getPath().getName().startswith("v"))

    def current_paths(self) -> list[str]:
        """The last base version and the appends after it."""
        live: list[str] = []
        for name in reversed(self._names()):
            if self._committed(name):
                live.append(f"{self.path}/{name}")
                if name.endswith(BASE):
                    break
        return live[::-1]

    def files(self, version_path: str) -> list[tuple[str, int]]:
        """Data files (name, bytes) of one version, markers excluded."""
        fs, jpath = self._fs_path(version_path)
        return [(st.getPath().getName(), st.getLen()) for st in fs.listStatus(jpath)
                if st.isFile() and not st.getPath().getName().startswith(("_", "."))]

    # -- writing -----------------------------------------------------------
    def _new_version(self, kind: str) -> str:
        return f"{self.path}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}-{kind}"

    def _write(self, df: DataFrame, kind: str, fmt: str, options: dict) -> str:
        target = self._new_version(kind)
        df.write.format(fmt).options(**options).mode("errorifexists").save(target)
        self._written.add(target)
        return target

    def replace(self, df: DataFrame, fmt: str = "parquet", **options) -> str:
        """Make ``df`` the whole contents, in one commit."""
        return self._write(df, BASE, fmt, options)

    def append(self, df: DataFrame, fmt: str = "parquet", **options) -> str:
        """Add ``df`` to the current contents, in one commit."""
        return self._write(df, APPEND, fmt, options)

    def remove_version(self, version_path: str) -> None:
        """Remove a version that this object has written."""
        if version_path in self._written:
            fs, jpath = self._fs_path(version_path)
            fs.delete(jpath, True)
            self._written.remove(version_path)

    def create(self, schema: StructType) -> None:
        """Create the folder with empty contents unless it already has some."""
        if not self.versions():
            self.replace(self.spark.createDataFrame([], schema))

    # -- reading -----------------------------------------------------------
    def exists(self) -> bool:
        return bool(self.versions())

    def read(self, fmt: str = "parquet", schema: StructType | None = None,
             **options) -> DataFrame | None:
        """Current contents, or None when nothing was ever committed."""
        paths = self.current_paths()
        if not paths:
            return None
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(paths)


def collection(spark: SparkSession, root: str, name: str) -> VersionedFolder:
    """The stored collection ``name`` under ``root``."""
    return VersionedFolder(spark, f"{root.rstrip('/')}/collections/{name}")


class ReportArea:
    """Report folders, or parts of collections, under one root, published in sets.

    A set is written to a new folder and becomes visible as a whole when that
    folder is marked as committed; a failed set is never read. The current
    contents of a report folder are those of the newest set that holds it, so
    publishing replaces earlier output and leaves other reports as they are.
    """

    def __init__(self, spark: SparkSession, root: str, area: str = "reports"):
        self._sets = VersionedFolder(spark, f"{root.rstrip('/')}/{area}")

    @contextmanager
    def new_set(self) -> Iterator[str]:
        """The folder to write a set of report folders into; committed on leaving."""
        target = self._sets._new_version(APPEND)
        yield target
        fs, marker = self._sets._fs_path(f"{target}/_SUCCESS")
        fs.create(marker).close()

    def every(self, folder: str) -> list[str]:
        """The paths of a folder in all committed sets, newest first."""
        paths = []
        for name in reversed(self._sets._names()):
            path = f"{self._sets.path}/{name}/{folder}"
            fs, jpath = self._sets._fs_path(path)
            if self._sets._committed(name) and fs.exists(jpath):
                paths.append(path)
        return paths

    def current(self, folder: str) -> str | None:
        """The path of a report folder's current contents; None without any."""
        return next(iter(self.every(folder)), None)

    def parts(self, folder: str) -> dict[str, str]:
        """The sub-folders of a folder in all committed sets, each with its newest path."""
        newest = {}
        for path in reversed(self.every(folder)):
            fs, jpath = self._sets._fs_path(path)
            for st in fs.listStatus(jpath):
                if st.isDirectory():
                    newest[st.getPath().getName()] = f"{path}/{st.getPath().getName()}"
        return newest
