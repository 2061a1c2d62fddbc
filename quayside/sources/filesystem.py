"""File listing and small metadata file I/O on any file system that Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of ``path``."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def inner_path(self, path: str) -> str:
        """Return ``path`` as an absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def fingerprint(self, path: str) -> str:
        """Return a hash that changes whenever a file at or below ``path`` is added, removed or modified."""
        files = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).collect()[0][0]
        )

    def files_behind(self, df: DataFrame) -> DataFrame:
        """Return the ``uri`` of each input file of ``df``. The list stays in the JVM, which already holds it."""
        jvm = self._spark._jvm
        session = self._spark._jsparkSession
        uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
        dataset = session.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(dataset.toDF(), self._spark).toDF("uri")

    def hidden_files(self, folder: str, pattern: str) -> list[str]:
        """Return the URIs of matching files that Spark skips because their names start with ``_`` or ``.``."""
        dir_glob, uris = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.inner_path(folder)), []
        while len(self._fs.globStatus(self._path(dir_glob)) or ()):
            hidden = (
                stat.getPath()
                for stat in self._fs.globStatus(self._path(f"{dir_glob}/[_.]*"))
                if stat.isFile()
            )
            uris += [
                path.toUri().toASCIIString()
                for path in hidden
                if fnmatchcase(path.getName(), pattern)
            ]
            dir_glob += "/[^_.]*"
        return uris

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a randomly named subfolder of ``parent``. Only the subfolder is removed at application exit."""
        folder = f"{parent}/scratch-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def passing_folder(self, parent: str) -> Iterator[str]:
        """Yield a randomly named temporary subfolder of ``parent``. Only the subfolder is removed on block exit."""
        folder = f"{parent}/passing-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def names_in(self, folder: str) -> list[str]:
        """List the entry names directly inside ``folder``. Return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, value: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = self._path(f"{path}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value, ensure_ascii=False, indent=1).encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"Could not publish {path}.")
