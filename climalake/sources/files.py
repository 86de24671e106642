"""File listing and small text file I/O on any Hadoop file system available to the session.

Path lists pass between Python and the JVM as one delimited string, since a Py4J call per path would be slow.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from hashlib import sha256

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_SEPARATOR = "\0"

_PARQUET_LAYOUT = {
    # Dates and row IDs mostly increment by one. Without a dictionary, the v2 writer delta-encodes them.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#date": "false",
    # Cap the row group size, since a row group cannot be split across tasks.
    "parquet.block.row.count.limit": "500000",
}


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _as_sequence(spark: SparkSession, array: JavaObject) -> JavaObject:
    return _java_class(spark, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path: absolute and prefixed with its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder as hidden or metadata."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _paths_from_statuses(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    if not statuses:
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(_as_sequence(spark, paths).mkString(_SEPARATOR).split(_SEPARATOR))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return _paths_from_statuses(spark, file_system.globStatus(path))


def folder_version(spark: SparkSession, folder: str) -> str:
    """Hash a folder's entry names and total size. This detects rewrites, as Spark gives every file a new name."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    names = [
        entry.rpartition("/")[2]
        for entry in _paths_from_statuses(spark, file_system.listStatus(path))
    ]
    return sha256(
        repr((names, file_system.getContentSummary(path).getLength())).encode()
    ).hexdigest()[:16]


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def read_parquet(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Read Parquet like ``reader.parquet(*paths)``, but without a Py4J call per path."""
    if not paths:
        return reader.parquet()
    splitter = _java_class(reader._spark, "java.util.regex.Pattern").compile(_SEPARATOR)
    return reader._df(reader._jreader.parquet(splitter.split(_SEPARATOR.join(paths))))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for lake and warehouse files. It uses Zstandard, which compresses them better than Snappy."""
    return df.write.options(compression="zstd", **_PARQUET_LAYOUT)


def count_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without transferring the file names from the JVM."""
    return len(df._jdf.inputFiles())


def empty_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return the ``path`` of each zero-byte data file under the folders. Spark lists these but never scans them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(folders))
    )
    input_paths = _as_sequence(spark, files_df._jdf.inputFiles())
    encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    listed_df = DataFrame(
        spark._jsparkSession.createDataset(input_paths, encoder).toDF(), spark
    ).toDF("path")
    scanned_df = files_df.select("_metadata.file_path").toDF("path")
    # Normalize the join key: the two sides format URIs without a host differently.
    normalized_path = F.regexp_replace("path", r"^(\w+):///", "$1:/").alias("path")
    return listed_df.select(normalized_path).join(
        scanned_df.select(normalized_path), "path", "left_anti"
    )


def stream_reader(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a streaming reader for files that arrive in a folder.

    ``maxFileAge`` is raised because by default Spark ignores files over a week older than the newest.
    """
    make_folder(spark, folder)
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup="true")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder
