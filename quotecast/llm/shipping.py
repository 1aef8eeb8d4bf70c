"""Distribute this library to executors so tasks can import it even where it is not installed."""

import io
import zipfile
from contextlib import closing
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from quotecast.filesystem import resolve_hadoop_path
from quotecast.workspace import get_checkpoint_dir

_ARCHIVE = "quotecast-sources.zip"


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Zip the library's sources and add them to the application, unless already in an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        file.endswith(_ARCHIVE) for file in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )

    # The application's checkpoint directory outlives its scratch tables, so executors that start
    # later can still fetch the archive.
    get_checkpoint_dir(spark)
    archive_path = f"{sc.getCheckpointDir()}/{_ARCHIVE}"
    file_system, hadoop_path = resolve_hadoop_path(spark, archive_path)
    with closing(file_system.create(hadoop_path)) as output_stream:
        output_stream.write(bytearray(buffer.getvalue()))
    sc.addPyFile(archive_path)
