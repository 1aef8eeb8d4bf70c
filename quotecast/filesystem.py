"""Path and small-file helpers that use the Hadoop API to support any file system Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path that matches a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of all that lies directly in a folder; none if there is no such folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, matching how Spark reports file paths."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise if `path` exists and is neither an empty directory nor previous Spark job output."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    is_spark_output = any(
        exists(spark, f"{path}/{name}") for name in ("_SUCCESS", "_temporary")
    )
    if not is_spark_output and len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds files that no job wrote; choose another output folder"
        )


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a possibly compressed UTF-8 file. Return None for an empty file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    codec = hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(
        hadoop_path
    )
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        with closing(
            java.io.BufferedReader(java.io.InputStreamReader(stream, "UTF-8"))
        ) as reader:
            line = reader.readLine()
    return line and line.removeprefix("\ufeff")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")
