"""Spark session settings the library relies on, and the shared scratch folder."""

from __future__ import annotations

import contextlib
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation, SparkSession

# Scratch folders made by this process, so that only those are ever removed.
_made_here: set[str] = set()
_scopes = threading.local()

# Settings every job assumes: UTC wall clock, adaptive execution (coalescing,
# skew-join splitting), and Parquet timestamps written as INT64 micros so
# that min/max statistics can skip row groups on time filters.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "logloom",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for logloom jobs.

    ``checkpoint_dir`` is only applied when the cluster has not already named
    a shared checkpoint folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Without one, a folder in the warehouse serves, which the driver and all
    executors share as well.
    """
    return (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder.

    Jobs that must materialize intermediate tables (stores, stream
    checkpoints, lineage cuts) write there, so that every executor sees them.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _made_here.add(path)
    for scope in getattr(_scopes, "stack", []):
        scope.append(path)
    return path


@contextlib.contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, on exit, the scratch folders made inside the block.

    For repeated work such as a streaming micro-batch, whose intermediate
    tables are not needed once the batch is written. Only folders this
    process made with :func:`scratch_dir` are ever removed.
    """
    made: list[str] = []
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    stack.append(made)
    try:
        yield
    finally:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i] is made:
                del stack[i]
                break
        for path in made:
            _remove_own(spark, path)


def _remove_own(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    if path not in _made_here or sc._jsc is None:
        return
    jvm = sc._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
    _made_here.discard(path)


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return a DataFrame reading it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the raw input) and, unlike ``checkpoint()``, computes ``df``
    only once. Use it where several branches of a job read the same costly
    intermediate result.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def observed(observation: Observation, name: str, default):
    """A value that ``observation`` counted, or ``default``: where the input turns
    out to be empty, Spark may drop the whole step that counts."""
    try:
        return observation.get.get(name, default)
    except Py4JJavaError:
        return default
