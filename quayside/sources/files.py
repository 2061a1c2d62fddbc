"""Read and write whole files as DataFrame rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from quayside.operators.ordering import rows_before, with_running_aggregates_by_range
from quayside.runtime import materialize, create_local_dataframe
from quayside.sources.filesystem import FileSystem

FILE_SCHEMA = "file_id bigint, file_name string, content binary"

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Listing:
    """A recursive listing of the files in an existing ``folder`` whose base names match the glob ``pattern``.

    ``file_name`` is the path relative to the folder, and ``file_id`` numbers those paths from 1. Subfolders starting
    with ``_`` or ``.`` are skipped, as by convention they hold incomplete output.
    """

    def __init__(self, spark: SparkSession, folder: str, pattern: str) -> None:
        self.spark = spark
        self.folder = folder
        self.pattern = pattern
        self._files = FileSystem(spark, folder)
        self._scan = self.reader().format("binaryFile").load(folder)
        self._hidden = self._files.hidden_files(folder, pattern)
        uris = self._files.files_behind(self._scan).union(self._hidden_uris())
        names = uris.select(self.name_of("uri"))
        numbered = with_running_aggregates_by_range(
            names, ["file_name"], earlier=rows_before()
        )
        self.names = materialize(
            numbered.selectExpr("earlier + 1 AS file_id", "file_name")
        )

    def reader(self) -> DataFrameReader:
        return self.spark.read.options(
            pathGlobFilter=self.pattern, recursiveFileLookup=True
        )

    def name_of(self, uri: Column | str) -> Column:
        """Convert a percent-encoded URI to a relative ``file_name``."""
        return self._relative(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))))

    def contents(self, max_bytes: int | None = None) -> DataFrame:
        """Return the files as ``FILE_SCHEMA`` rows, excluding any that Spark's scan reports as over ``max_bytes``.

        The scan skips empty files and files starting with ``_`` or ``.``, so both are added back here.
        """
        scanned = self._scan.select(self._relative(F.col("path")), "content", "length")
        if self._hidden:
            hidden = self._hidden_uris().select(self.name_of("uri"))
            content = Folder.at(self.spark, self.folder).content_of("file_name")
            scanned = scanned.union(hidden.select("file_name", content, F.lit(0)))
        empty_files = self.names.join(scanned, "file_name", "left_anti").withColumn(
            "content", F.lit(b"")
        )
        within_limit = (
            scanned
            if max_bytes is None
            else scanned.where(F.col("length") <= max_bytes)
        )
        with_ids = within_limit.drop("length").join(self.names, "file_name")
        return with_ids.unionByName(empty_files).select(
            "file_id", "file_name", "content"
        )

    def has_larger_than(self, size_bytes: int) -> bool:
        return (
            not self._scan.where(F.col("length") > size_bytes).select("path").isEmpty()
        )

    def _hidden_uris(self) -> DataFrame:
        return create_local_dataframe(
            self.spark, [{"uri": uri} for uri in self._hidden], "uri string"
        )

    def _relative(self, path: Column) -> Column:
        abs_path = F.regexp_replace(path, r"\A[^/:]+:(//[^/]*)?", "")
        return F.substr(
            abs_path, F.lit(len(self._files.inner_path(self.folder).rstrip("/")) + 2)
        ).alias("file_name")


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files of a :class:`Listing` with their ``content``. Return no rows if the folder does not exist."""
    if not FileSystem(spark, folder).exists(folder):
        return create_local_dataframe(spark, [], FILE_SCHEMA)
    return Listing(spark, folder, pattern).contents()


def as_files(spark: SparkSession, source: DataFrame | str, pattern: str) -> DataFrame:
    """Return files matching ``pattern`` (``*`` and ``?`` are wildcards) from a folder or a DataFrame of file bytes."""
    if isinstance(source, str):
        return read_files(spark, source, pattern)
    like_pattern = pattern.translate(
        str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": "\\\\"})
    )
    return source.where(F.col("file_name").like(like_pattern)).select(
        "file_id", "file_name", "content"
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to a file called ``file_name`` in ``folder``, from the executors."""
    target = Folder.at(files.sparkSession, folder)

    def write_partition(rows: Iterator[Row]) -> None:
        for row in rows:
            target.write(row.file_name, row.content)

    files.select("file_name", "content").foreachPartition(write_partition)


@dataclass
class Folder:
    """Executor-side access to a shared folder. Writes are atomic, and a retried task overwrites its earlier output."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Resolve ``location`` as Spark does, using the default file system if it has no scheme."""
        scheme, _, rest = FileSystem(spark, location).uri(location).partition(":")
        return cls(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")

    def write(self, name: str, content: bytes) -> None:
        if not {"", ".", ".."}.isdisjoint(name.split("/")):
            raise ValueError(f"{name!r} is not a name inside the folder.")
        filesystem, root = self._opened
        parent = f"{root}/{name}".rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{root}/{name}")

    def read(self, name: str) -> bytes:
        filesystem, root = self._opened
        with filesystem.open_input_stream(f"{root}/{name}", compression=None) as stream:
            return stream.read()

    def content_of(self, name: Column | str) -> Column:
        @F.arrow_udf("binary")
        def read_batch(names: pa.Array) -> pa.Array:
            return pa.array(map(self.read, names.to_pylist()), pa.binary())

        return read_batch(name)

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)
