"""State of ``foreachBatch`` jobs: tables in parts, found through one small catalogue per micro-batch.

Some jobs need state that Spark's stateful operators do not offer, such as
messages held back behind a gap or followers as of each message.  They keep
it in tables of Parquet folders next to their output:

* a table is divided into parts (ranges of numbers, hours, groups of users),
  and a batch reads and writes only the parts it touches;
* rows are added to a part, not rewritten; a part of many folders is merged
  into one when a batch has added to it, and a part that is no longer needed
  is left out of the catalogue;
* batch ``N`` opens the catalogue of batch ``N - 1``, so no folder is ever
  listed, however long the job has been running.

A batch changes nothing that the one before has left, and writes its own
catalogue last.  Repeating it after a failure or restart therefore gives the
same state.  Folders that only older batches need are deleted by the run that
wrote them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders of one part after which it is merged.
MERGE_AT = 8
PART = "part"

# Folders and catalogues that this process has written and not deleted yet.
_written: set[str] = set()


def _file(spark: SparkSession, path: str):
    """A path and its file system, which may be remote."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, path = _file(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder or file if this process has written it."""
    if path in _written:
        files, target = _file(spark, path)
        files.delete(target, True)
        _written.discard(path)


class BatchState:
    """What micro-batch ``batch_id`` finds and leaves.

    ``values`` holds single numbers; tables are reached by name.  ``commit``
    must be called when everything is written.
    """

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        self.spark, self.path, self.batch_id = spark, path.rstrip("/"), batch_id
        self.label, self.running = str(batch_id), True
        self._load(batch_id - 1)

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> BatchState | None:
        """The state that the last batch has left, to read it or to change it after the run."""
        numbers = [int(n.removesuffix(".json")) for n in _names(spark, f"{path.rstrip('/')}/catalogue") if n.endswith(".json") and n[0] != "."]
        if not numbers:
            return None
        state = cls.__new__(cls)
        state.spark, state.path, state.batch_id = spark, path.rstrip("/"), max(numbers)
        state._load(state.batch_id)
        state.label, state.running = f"{state.batch_id}-after-{state.changes}", False
        return state

    def _catalogue(self, batch_id: int) -> str:
        return f"{self.path}/catalogue/{batch_id}.json"

    def _load(self, batch_id: int) -> None:
        found: dict = {}
        if batch_id >= 0:
            files, path = _file(self.spark, self._catalogue(batch_id))
            stream = files.open(path)
            try:
                found = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
        self.values: dict[str, int | None] = found.get("values", {})
        # Table, then part, then the folders that hold it; the last folder may be this batch's.
        self.before: dict[str, dict[str, list[str]]] = found.get("tables", {})
        self.tables = {name: {part: list(folders) for part, folders in parts.items()} for name, parts in self.before.items()}
        self.dropped: list[str] = found.get("dropped", [])
        self.changes: int = found.get("changes", 0)

    def parts(self, table: str) -> set[int]:
        """The parts of a table that hold rows."""
        return {int(part) for part in self.tables.get(table, {})}

    def read(self, table: str, schema: T.StructType, parts: Iterable[int] | None = None, added: bool | None = None) -> DataFrame:
        """Rows of a table, or of some of its parts.

        ``added`` selects the rows that this batch has added, or only those
        from before it.
        """
        now = self.tables.get(table, {})
        chosen = now if parts is None else {str(p) for p in parts} & now.keys()
        old = {folder for folders in self.before.get(table, {}).values() for folder in folders}
        folders = [f for part in chosen for f in now[part] if added is None or (f not in old) == added]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{f}" for f in folders))

    def _write(self, table: str, rows: DataFrame, part: Column, label: str) -> dict[str, str]:
        folder = f"{table}/{label}"
        divided = rows.withColumn(PART, part.cast("long")).hint("rebalance", PART)
        divided.write.mode("overwrite").partitionBy(PART).parquet(f"{self.path}/{folder}")
        names = [n for n in _names(self.spark, f"{self.path}/{folder}") if n.startswith(f"{PART}=")]
        _written.update(f"{self.path}/{folder}/{n}" for n in names)
        return {n.removeprefix(f"{PART}="): f"{folder}/{n}" for n in names}

    def add(self, table: str, rows: DataFrame, part: Column) -> set[int]:
        """Add rows to the parts that the integer ``part`` names; returns these parts.

        A batch adds to a table once.
        """
        written = self._write(table, rows, part, self.label)
        for name, folder in written.items():
            self.tables.setdefault(table, {}).setdefault(name, []).append(folder)
        return {int(name) for name in written}

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace a small table, kept as one part."""
        written = self._write(table, rows, F.lit(0), self.label)
        self.tables[table] = {name: [folder] for name, folder in written.items()}

    def drop(self, table: str, parts: Iterable[int]) -> None:
        """Leave out parts that no later batch needs."""
        for part in parts:
            self.tables.get(table, {}).pop(str(part), None)

    def merge(self, table: str, schema: T.StructType, part: Column, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Write parts that have many folders anew, as ``merged`` returns their rows."""
        full = [p for p, folders in self.tables.get(table, {}).items() if len(folders) >= MERGE_AT]
        if full:
            written = self._write(table, merged(self.read(table, schema, map(int, full))), part, f"{self.label}-merged")
            self.drop(table, map(int, full))
            self.tables[table].update({name: [folder] for name, folder in written.items()})

    def commit(self) -> None:
        """Write this batch's catalogue, then delete what only earlier batches needed."""

        def folders(tables: dict) -> set[str]:
            return {f for parts in tables.values() for listed in parts.values() for f in listed}

        content = {
            "values": self.values,
            "tables": self.tables,
            "dropped": sorted((folders(self.before) - folders(self.tables)).union(() if self.running else self.dropped)),
            "changes": self.changes + 1,
        }
        path = self._catalogue(self.batch_id)
        files, target = _file(self.spark, path)
        stream = files.create(target, True)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        _written.add(path)
        if self.running:
            # The batch before has ended, since this one runs: nothing will repeat it.
            for folder in self.dropped:
                _delete(self.spark, f"{self.path}/{folder}")
            _delete(self.spark, self._catalogue(self.batch_id - 2))
