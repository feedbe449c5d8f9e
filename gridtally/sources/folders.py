"""Parquet tables in which every writer keeps its rows in folders of its own, and merging their small files.

A stream that writes every few seconds leaves thousands of small files behind.
Merging writes their rows once more, in few files, as a writer of its own, and
then records in one step which folders those rows replace.  Readers leave out
replaced folders, and merged rows that no record names yet; so they see every
row once, whatever is being written or has failed half-way.  Other writers go
on undisturbed, since nobody touches another's folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.config import delete_folder, path_exists

FILE_BYTES = 128 << 20


class FolderTable:
    """A table at ``path`` with one folder for each writer and value of ``key``, such as a day.

    ``partitions`` has both columns in the order of the folders.  Writers are named by text or by whole numbers
    from 0; merged rows get names starting with ``merged-``, or numbers below 0.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partitions: list[str], writer: str) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.partitions, self.writer = partitions, writer
        self.key, = (p for p in partitions if p != writer)
        self.written: set[str] = set()

    @property
    def records(self) -> str:
        return f"{self.path}/_merges"

    def _folder(self, writer: Column | str, key: Column | str) -> Column:
        return F.concat_ws("/", F.col(writer).cast("string"), F.col(key).cast("string"))

    def _merges(self) -> list[tuple[str, str]]:
        """Replaced folders, each with the writer that now has their rows."""
        if not path_exists(self.spark, self.records):
            return []
        rows = self.spark.read.schema("folder string, merged string").parquet(self.records)
        return [(r.folder, r.merged) for r in rows.collect()]

    def live(self, rows: DataFrame) -> DataFrame:
        """Those of the table's rows that count.  The filter is on folders, so no file of the others is opened."""
        merges = self._merges()
        name = F.col(self.writer).cast("string")
        counts = ~name.rlike("^(merged)?-") | name.isin(sorted({m for _, m in merges}))
        return rows.where(counts & ~self._folder(self.writer, self.key).isin([folder for folder, _ in merges]))

    def read(self) -> DataFrame:
        return self.live(self.spark.read.schema(self.schema).parquet(self.path))

    def write(self, rows: DataFrame, writer: str | int) -> None:
        """Stores rows, which bring the key column, as those of one writer, in place of what it had for the same keys."""
        columns = [c for c in self.schema.names if c != self.writer]
        named = rows.select(*columns, F.lit(writer).alias(self.writer))
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.partitions).parquet(self.path)
        self.written.add(str(writer))

    def files(self) -> DataFrame:
        """For each key, the number of files that readers open (``files``) and their ``bytes``."""
        files = self.read().select(self.key, "_metadata.file_path", "_metadata.file_size").distinct()
        return files.groupBy(self.key).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))

    def merge(self, file_bytes: int = FILE_BYTES, where: Column | None = None,
              combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
        """Merges the files of every key that has more of them than its size needs; returns the number of such keys.

        ``where`` restricts the keys; ``combine`` may add up rows, as long as readers get the same answers.
        """
        parts = F.ceil(F.col("bytes") / file_bytes)
        crowded = self.files().where(F.col("files") > parts).select(self.key, parts.alias("parts"))
        parts_of = {r[0]: r[1] for r in (crowded if where is None else crowded.where(where)).collect()}
        if not parts_of:
            return 0
        named = self.schema[self.writer].dataType.typeName() == "string"
        merged = f"merged-{uuid.uuid4().hex[:12]}" if named else -1 - len({m for _, m in self._merges()})
        # The table's files are listed here, once; what writers add from now on stays as it is.
        rows = self.read().where(F.col(self.key).isin(list(parts_of)))
        folders = [r[0] for r in rows.select(self._folder(self.writer, self.key)).distinct().collect()]
        content = [c for c in self.schema.names if c not in self.partitions]
        most = max(parts_of.values())
        part = F.lit(0) if most == 1 else F.pmod(F.xxhash64(*content), F.element_at(
            F.create_map(*[F.lit(x) for pair in parts_of.items() for x in pair]), F.col(self.key)))
        self.write(combine(rows.drop(self.writer)).repartition(len(parts_of) * most, self.key, part), merged)
        self.spark.createDataFrame([(f, str(merged)) for f in sorted(folders)], "folder string, merged string").coalesce(1).write.mode(
            "append").parquet(self.records)
        return len(parts_of)

    def remove_replaced(self) -> int:
        """Removes replaced folders that this object has written itself; returns their number.

        Readers that began before the merge may still need them, so call it once those are done.
        """
        gone = 0
        for folder, _ in self._merges():
            writer, key = folder.split("/", 1)
            if writer in self.written:
                names = {self.writer: writer, self.key: key}
                gone += delete_folder(self.spark, "/".join([self.path, *(f"{p}={names[p]}" for p in self.partitions)]))
        return gone
