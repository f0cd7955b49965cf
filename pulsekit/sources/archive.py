"""Reading a waveform archive directly from storage.

Spark's ``binaryFile`` source lists an archive recursively and yields one
row per file with the same columns the jobs expect (path, modification_time,
length, content).  Selecting only ``path`` and ``length`` lists the archive
without reading file bytes.  Like every Spark file listing it skips names
starting with '_' or '.'; ``read_folder`` misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.config import ensure_checkpoint_dir
from pulsekit.runtime import ship_package

# The columns of Spark's binaryFile source, and the names the jobs use.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def _renamed(df: DataFrame) -> DataFrame:
    return df.select("path", F.col("modificationTime").alias("modification_time"),
                     "length", "content")


def read_archive(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively), optionally filtered by a
    file-name glob such as ``*.hea``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _renamed(reader.load(root))


def stream_archive(spark: SparkSession, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``root`` as a stream, in micro-batches of at most
    ``max_files_per_trigger`` files."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _renamed(reader.load(root))


ENTRY_SCHEMA = "path string, folder boolean, length bigint, modification_time timestamp"
LISTED_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
FILES_PER_TASK = 1_000


def _storage(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), root.rstrip("/")) if "://" not in root else fs.FileSystem.from_uri(root.rstrip("/"))


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, modification_time`` of every file below a folder, whatever its
    name; paths are relative to the folder.  An absent folder is an error.

    Spark's own file sources leave out names starting with '_' or '.'.  Here tasks
    list the folders of one level after the other, so no single task lists them all."""
    storage, base = _storage(root)
    if storage.get_file_info(base).type != fs.FileType.Directory:
        raise FileNotFoundError(f"no such folder: {root}")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = storage.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{i.base_name}".lstrip("/") for i in found], pa.string()),
                     pa.array([i.type == fs.FileType.Directory for i in found], pa.bool_()),
                     pa.array([i.size for i in found], pa.int64()),
                     pa.array([i.mtime for i in found], pa.timestamp("us", "UTC"))],
                    ["path", "folder", "length", "modification_time"])

    ship_package(spark)
    ensure_checkpoint_dir(spark)
    level = spark.createDataFrame([("",)], "path string")
    files = spark.createDataFrame([], ENTRY_SCHEMA)
    while not level.isEmpty():
        found = level.repartition("path").mapInArrow(entries, ENTRY_SCHEMA).checkpoint()
        files, level = files.unionByName(found.where("NOT folder")), found.where("folder").select("path")
    return files.drop("folder")


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below a folder with its content, in the shape of the file table that
    decoding and conversion read; paths are relative to the folder."""
    storage, base = _storage(root)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, path in enumerate(batch.column("path").to_pylist()):
                with storage.open_input_stream(f"{base}/{path}", compression=None) as file:
                    content = file.read()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), batch.column("modification_time").slice(at, 1),
                     pa.array([len(content)], pa.int64()), pa.array([content], pa.large_binary()).cast(pa.binary())],
                    ["path", "modification_time", "length", "content"])

    listed = list_folder(spark, root)
    tasks = max(spark.sparkContext.defaultParallelism, -(-listed.count() // FILES_PER_TASK))
    return listed.select("path", "modification_time").repartition(tasks, "path").mapInArrow(read, LISTED_SCHEMA)
