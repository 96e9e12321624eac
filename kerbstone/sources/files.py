"""File utilities for any file system that Spark supports.

PySpark has no public file system API, so this module calls Hadoop's in the JVM.
"""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, substring_index, xxhash64
from pyspark.sql.types import StructType, TimestampType

from kerbstone.schemas import BINARY, LONG, STRING, schema
from kerbstone.session import create_local_dataframe
from kerbstone.workspace import generate_unique_name

FILE_LISTING_SCHEMA = schema(path=STRING, modificationTime=TimestampType(), length=LONG)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_any_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the name of one visible entry in ``directory``, if any, without a full listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if is_visible(name := entries.next().getPath().getName()):
            return name
    return None


def is_visible(name: str) -> bool:
    """Return whether Spark's readers treat a file or directory with this name as data."""
    return not name.startswith(("_", "."))


def list_partition_paths(
    spark: SparkSession, directory: str, column: str
) -> dict[str, str]:
    """Map each partition value to its ``<column>=<value>`` path in ``directory``."""
    return {
        unquote(name.partition("=")[2]): f"{directory}/{name}"
        for name in list_directory(spark, directory)
        if name.startswith(f"{column}=")
    }


def get_max_partition_value(spark: SparkSession, directory: str, column: str) -> int:
    """Return the highest value among the ``<column>=<number>`` entries, or 0 if there are none."""
    return max(map(int, list_partition_paths(spark, directory, column)), default=0)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the start of a file, decompressing by extension. Raises ``ValueError`` if that fails."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as stream:
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )
        except Py4JJavaError as error:
            raise ValueError(
                f"Unreadable: {error.java_exception.getMessage()}"
            ) from error


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, path)[1], target_path
    ):
        raise OSError(f"Cannot move {path} to {target}")


def escape_glob(path: str) -> str:
    """Return a glob pattern that matches only ``path``."""
    directory, _, name = path.rpartition("/")
    escaped = re.sub(r"([\\*?\[\]{},])", r"\\\1", name)
    return f"{directory}/{{{escaped}}}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str, *markers: str) -> Iterator[str]:
    """Yield a new staging path under ``parent`` that is deleted on success and kept on failure.

    The ``markers`` are deleted first, so a directory that still has them is never partly deleted.
    """
    staging_dir = f"{parent}/{generate_unique_name('staged')}"
    yield staging_dir
    for cleanup_path in (
        *(f"{staging_dir}/{marker}" for marker in markers),
        staging_dir,
    ):
        fs, hadoop_path = _resolve_hadoop_path(spark, cleanup_path)
        fs.delete(hadoop_path, True)


def list_files(
    spark: SparkSession,
    path: str,
    partition_schema: StructType = schema(),
    **options: str,
) -> DataFrame:
    """List each data file's path, modification time, length and partitions without opening it."""
    if partition_schema and not list_partition_paths(
        spark, path, partition_schema.names[0]
    ):
        return create_local_dataframe(
            spark, [], schema(FILE_LISTING_SCHEMA, partition_schema)
        )
    read_schema = schema(FILE_LISTING_SCHEMA, schema(content=BINARY), partition_schema)
    return (
        spark.read.format("binaryFile")
        .schema(read_schema)
        .load(path, **options)
        .drop("content")
    )


def listing_fingerprint() -> Column:
    """Aggregate :func:`list_files` into a hash that detects added, removed or modified files."""
    name = substring_index("path", "/", -1)
    return bit_xor(xxhash64(name, "length", "modificationTime")).alias("version")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
