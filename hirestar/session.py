"""Session settings the library relies on, and where runs keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_scratch_by_session: dict = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Set the runtime options the JSON semantics depend on.

    A repeated key in one JSON object keeps its last value, as the
    warehouse's JSON columns do; Spark's variant parser rejects such objects
    unless told otherwise.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set to storage every executor can reach.  Only in
    local mode, when it is unset, does the library make its own folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not configured and sc is not None:
        configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    key = id(spark)
    if key not in _scratch_by_session:
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="hirestar-")
        if sc is not None:
            sc.setCheckpointDir(folder)
        _scratch_by_session[key] = folder
    return _scratch_by_session[key].rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/hirestar/{name}-{uuid.uuid4().hex[:12]}"
