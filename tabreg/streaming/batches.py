"""Tables that a stream writes batch by batch, with past batches merged while the stream runs on.

A batch goes to a folder of its own, named for the batches it holds: ``<first>-<last>-<random part>``.
A merge writes what several folders hold to a new one, ``0-57-…`` say, and a reader takes the widest
complete folder from each point on. Folders are never changed once written, so a reader finds every
batch exactly once before, during and after a merge, and a merge or batch that was cut short leaves
only an incomplete folder, which nobody reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Folders written by this process; no others are ever removed.
_MADE: set[str] = set()
_MARK_COMPLETE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Folder(NamedTuple):
    first: int
    last: int
    path: str


class BatchTable:
    """A table below ``path`` with the columns of ``schema``.

    ``combine`` turns rows of several batches into the rows that they stand for together, such as the
    sum of counts per day. It must give the same result whether applied to all rows at once or first
    to some of them. Without it the batches' rows simply belong to the table.

    A table belongs to one stream and its checkpoint: batch numbers must not start again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str,
                 combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._combine = combine

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch as it is; readers and merges combine. One that is complete already, replayed after a restart, is left as it is."""
        if not any(f.first <= batch_id <= f.last for f in self._complete()):
            self._store(rows, batch_id, batch_id)

    def read(self) -> DataFrame:
        """Everything written so far. The result can be read until the merge after the next one."""
        folders = self._current()
        if not folders:
            return self._spark.createDataFrame([], self._schema)
        rows = self._rows(folders)
        merged = len(folders) == 1 and folders[0].first < folders[0].last
        return self._combine(rows) if self._combine and not merged else rows

    def merge(self, since: int = 0) -> None:
        """Bring all complete batches from number ``since`` on together in one folder.

        A folder that also holds earlier batches is left as it is.

        Folders that an earlier merge replaced are removed, if this process wrote them; the ones
        replaced now stay until the next merge, for readers that have just begun. Safe beside a running
        stream. Only one merge of a table may run at a time.
        """
        found = self._complete()
        current = _widest(found)
        chosen = [folder for folder in current if folder.first >= since]
        if len(chosen) > 1:
            rows = self._rows(chosen)
            merged = self._combine(rows) if self._combine else rows.hint("rebalance")
            self._store(merged, chosen[0].first, chosen[-1].last)
        for folder in set(found) - set(current):
            if folder.path in _MADE:
                self._file_system().delete(self._hadoop_path(folder.path), True)
                _MADE.discard(folder.path)

    def folders(self) -> list[str]:
        """The folders that a reader opens now."""
        return [folder.path for folder in self._current()]

    def replaced_folders(self) -> list[str]:
        """Complete folders that merges have replaced, those of earlier processes included."""
        found = self._complete()
        return sorted(f.path for f in set(found) - set(_widest(found)))

    def _rows(self, folders: list[_Folder]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*[f.path for f in folders])

    def _store(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self._path}/{first}-{last}-{uuid.uuid4().hex}"
        rows.write.option(_MARK_COMPLETE, "true").parquet(path)
        _MADE.add(path)

    def _current(self) -> list[_Folder]:
        return _widest(self._complete())

    def _complete(self) -> list[_Folder]:
        marks = self._file_system().globStatus(self._hadoop_path(f"{self._path}/*/_SUCCESS")) or []
        names = [mark.getPath().getParent().getName() for mark in marks]
        return [_Folder(int(first), int(last), f"{self._path}/{name}")
                for name in names for first, last, _ in [name.split("-")]]

    def _hadoop_path(self, path: str):
        return self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self):
        return self._hadoop_path(self._path).getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())


def first_to_merge(done: int, merge_every: int, fan_in: int = 32) -> int:
    """The batch from which to merge once ``done`` batches are stored, a multiple of ``merge_every``.

    Mostly that is the last ``merge_every`` batches; ``fan_in`` merged folders of one width are merged
    in turn. A row is then rewritten once per width, not with every merge, and few folders remain.
    """
    width = merge_every
    while done % (width * fan_in) == 0:
        width *= fan_in
    return done - width


def _widest(folders: list[_Folder]) -> list[_Folder]:
    """Folders that hold every batch once, as few as there can be."""
    chosen: list[_Folder] = []
    for folder in sorted(folders, key=lambda f: (f.first, -f.last, f.path)):
        if not chosen or folder.first > chosen[-1].last:
            chosen.append(folder)
    return chosen
