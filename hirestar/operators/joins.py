"""Key probes and stored intermediate tables."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from hirestar.session import new_run_dir


def keys_present(large: DataFrame, small_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` of ``large`` that also occur in ``small_keys``.

    Only the key columns of ``large`` are read.  Adaptive execution picks the
    join by the measured size of ``small_keys``."""
    keys = list(keys)
    small = small_keys.select(*keys).distinct()
    return large.select(*keys).join(small, keys, "left_semi").distinct()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table under the shared folder and read back.

    One computation, stored columnar; unlike a cached frame it survives the
    loss of an executor and holds no executor memory."""
    path = new_run_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
