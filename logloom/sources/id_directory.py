"""A directory of message ids: in which data file of the store each message lies.

Random ids leave nothing to prune by, so a lookup would open every file. The
directory is a table of ``id, file``, dealt into ``bucket`` folders by a hash of the
id, so a lookup reads few buckets and then only the files named there.

The directory never has to follow the store's writers. Data files are written once
and not changed; a batch that is written again, a retention pass and a compaction
all leave new files. A lookup passes over entries of files that are gone, and also
searches the files that came after the last :func:`update_directory`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.store import file_name, path_exists, read_messages, stored_files, stored_rows
from logloom.sources.tables import bloom_filter

BUCKETS = 256


def _bucket(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(BUCKETS)).cast("int")


def _known_files(spark: SparkSession, directory: str) -> set[str]:
    """Names of the data files that the directory covers, one for each file of the store."""
    if not path_exists(spark, f"{directory}/files"):
        return set()
    return {row["file"] for row in spark.read.parquet(f"{directory}/files").collect()}


def update_directory(spark: SparkSession, store: str, directory: str, rebuild: bool = False) -> int:
    """Enter the ids of the store's new data files; returns how many files those were.

    With ``rebuild``, all files are entered anew, which drops entries of files that
    are gone and joins the small files that many updates leave. The list of covered
    files is written last, so a broken run is made good by the next one.
    """
    known = set() if rebuild else _known_files(spark, directory)
    new = sorted(set(stored_files(spark, store)) - known)
    if not new and not rebuild:
        return 0
    mode = "overwrite" if rebuild else "append"
    files = spark.createDataFrame([(name,) for name in new], "file string")
    if rebuild:  # a run that breaks off now must not leave files that seem covered
        files.limit(0).write.mode(mode).option("partitionOverwriteMode", "static").parquet(f"{directory}/files")
    if new:
        entries = stored_rows(spark, store, new).select(
            "id", file_name(F.col("_metadata.file_path")).alias("file")).withColumn("bucket", _bucket("id"))
        (entries.hint("rebalance", "bucket").sortWithinPartitions("bucket", "id")
         .write.mode(mode).option("partitionOverwriteMode", "static")
         .options(**bloom_filter("id")).partitionBy("bucket").parquet(f"{directory}/ids"))
    files.write.mode("append").parquet(f"{directory}/files")
    return len(new)


def messages_near(spark: SparkSession, store: str, directory: str, ids: DataFrame) -> DataFrame:
    """The part of the store that holds the messages with the ids in ``ids.id``.

    Whole data files: those that the directory names for these ids, and those that it
    doesn't cover yet. Apply :mod:`logloom.operators.lookup` to the result as to the
    whole store.
    """
    asked = ids.select("id").filter(F.col("id").isNotNull()).distinct().withColumn("bucket", _bucket("id"))
    stored, known = set(stored_files(spark, store)), _known_files(spark, directory)
    named = set()
    if known:
        buckets = [row["bucket"] for row in asked.select("bucket").distinct().collect()]
        entries = spark.read.parquet(f"{directory}/ids").filter(F.col("bucket").isin(buckets))
        hits = entries.join(asked, ["bucket", "id"], "left_semi").select("file").distinct()
        named = {row["file"] for row in hits.collect()}
    return read_messages(spark, store, sorted(stored & named | stored - known))
