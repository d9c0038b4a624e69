"""A numbered log of small commits that many writers can append to at the same time.

Commits are JSON files with consecutive numbers.  A commit counts once its file exists
under its final name, and only one writer can create that name.  A writer that another
one overtook decides again, with the other's commit in view.  So the numbers give the
order, and no clock takes part.

The log's folder must be on a file system that can rename without overwriting, such as
HDFS, or on a local disk.  Plain object stores lack that.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

from labelwise.session import hadoop_fs


class CommitLog:
    """The commits below ``<root>/_commits``, which Spark's readers of ``root`` skip."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/_commits"
        self._last = 0
        self._read: dict[int, dict] = {}

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"

    def _exists(self, number: int) -> bool:
        fs, path = hadoop_fs(self.spark, self._file(number))
        return fs.exists(path)

    def last(self) -> int:
        """The greatest number; found by doubling steps, since numbers have no gaps."""
        step = 1
        while self._exists(self._last + step):
            self._last += step
            step *= 2
        while step > 1:
            step //= 2
            if self._exists(self._last + step):
                self._last += step
        return self._last

    def entry(self, number: int) -> dict:
        if number not in self._read:
            fs, path = hadoop_fs(self.spark, self._file(number))
            stream = fs.open(path)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            self._read[number] = json.loads(text)
        return self._read[number]

    def newest_first(self) -> Iterator[dict]:
        return map(self.entry, range(self.last(), 0, -1))

    def newest(self, **values: object) -> dict | None:
        """The newest commit that holds all ``values``."""
        return next((e for e in self.newest_first() if all(e.get(k) == v for k, v in values.items())), None)

    def append(self, entry: dict | Callable[[], dict | None]) -> int | None:
        """Add a commit and return its number.

        A function is called for the entry, again whenever another writer came first; it
        may return None to commit nothing after all.
        """
        while True:
            number = self.last() + 1
            value = entry() if callable(entry) else entry
            if value is None:
                return None
            if self._create(number, json.dumps(value)):
                return number

    def _create(self, number: int, text: str) -> bool:
        """Publish a complete file under the commit's name unless that name exists."""
        fs, target = hadoop_fs(self.spark, self._file(number))
        _, draft = hadoop_fs(self.spark, f"{self.folder}/.draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            if fs.getUri().getScheme() != "file":
                return bool(fs.rename(draft, target))
            # A local rename overwrites; a hard link does not.
            os.link(*(unquote(urlparse(p.toUri().toString()).path) for p in (draft, target)))
            return True
        except FileExistsError:
            return False
        finally:
            fs.delete(draft, False)
