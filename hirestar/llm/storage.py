"""Files on shared storage, opened inside tasks by URI."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give files their final names; a repeated attempt finds them renamed."""
    for batch in batches:
        for old, new in zip(batch.column("temporary").to_pylist(), batch.column("path").to_pylist(), strict=True):
            system, path = located(old)
            if system.get_file_info(path).type != fs.FileType.NotFound:
                system.move(path, located(new)[1])
        yield batch


def committed(manifest: DataFrame, folder: str) -> DataFrame:
    """Commit written files: store the manifest, then rename what it names.

    ``manifest`` has the columns ``temporary`` and ``path``.  Files of attempts
    that failed or lost a race are in no manifest and keep their temporary names.
    """
    spark = manifest.sparkSession
    manifest.write.parquet(f"{folder}/_written")
    written = spark.read.schema(manifest.schema).parquet(f"{folder}/_written")
    written.mapInArrow(renamed, written.schema).write.parquet(f"{folder}/_manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_manifest")
