"""Tables that are replaced as a whole: readers keep the old version until the new one is done.

A table's folder holds two slots, ``a`` and ``b``, and the folder ``_versions`` with an empty file
for each finished version, named by its number and slot. A new version is built in the
slot that readers don't use, over the one before the last, and counts from the moment its file is
there. A stop at any time leaves the last finished version as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DONE = "_versions"


def _located(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    store, found = _located(spark, path)
    return store.exists(found)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders that lead to it."""
    store, found = _located(spark, path)
    store.create(found, True).close()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    store, found = _located(spark, folder)
    return [f.getPath().getName() for f in store.listStatus(found)] if store.exists(found) else []


@dataclass(frozen=True)
class Version:
    """One version of a table: its number (0 for none yet) and the folder of its data."""

    table: str
    number: int
    slot: str

    @property
    def folder(self) -> str:
        return f"{self.table}/{self.slot}"

    def finish(self, spark: SparkSession) -> None:
        """Make this the version that readers see."""
        touch(spark, f"{self.table}/{_DONE}/{self.number:09d}-{self.slot}")


def last_version(spark: SparkSession, table: str) -> Version:
    """The last finished version."""
    number, slot = max(names_in(spark, f"{table}/{_DONE}"), default="0-b").split("-")
    return Version(table, int(number), slot)


def next_version(spark: SparkSession, table: str) -> Version:
    """The version to build next, in the slot that isn't in use."""
    last = last_version(spark, table)
    return Version(table, last.number + 1, "b" if last.slot == "a" else "a")


def current_path(spark: SparkSession, table: str) -> str:
    """The folder to read: that of the last finished version, or ``table`` if it has no versions."""
    last = last_version(spark, table)
    return last.folder if last.number else table


def input_state(tables: Iterable[DataFrame]) -> str:
    """A name for the files behind ``tables``, which changes when any of them does.

    Only the files' paths, sizes and times are read. Tables without files never
    have the same name twice.
    """
    tables = list(tables)
    files = sorted({f for table in tables for f in table.inputFiles()})
    if not files:
        return uuid.uuid4().hex
    seen = (tables[0].sparkSession.read.format("binaryFile").load(files)
            .select(F.xxhash64("path", "modificationTime", "length").alias("file"))
            .agg(F.bit_xor("file"), F.count(F.lit(1))).first())
    return f"{seen[0] & (2**64 - 1):016x}-{seen[1]}"
