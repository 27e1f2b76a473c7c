"""Named Parquet tables in one folder, as the jobs in ``logloom.plans`` read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bloom_filter(column: str) -> dict[str, str]:
    """Writer options for a Parquet bloom filter on ``column`` that is as large as each file needs.

    A fixed filter takes 1 MB in every file, however few rows the file has.
    """
    return {f"parquet.bloom.filter.enabled#{column}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
            # Sizes to choose from, each half of the one before: 1 MB to 64 bytes.
            f"parquet.bloom.filter.candidates.number#{column}": "15"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))
