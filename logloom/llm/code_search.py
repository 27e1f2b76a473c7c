"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each with its own index. Two codes that differ in
at most ``s * (r + 1) - 1`` bits agree in one of ``s`` segments up to ``r``
bits, so a search that looks up ever more distant segment values may stop as
soon as that many bits cover its last neighbour.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logloom.session import materialize

NEIGHBOURS = 10
SEGMENT_BITS = 16
SEGMENTS = 64 // SEGMENT_BITS
# Codes that one task indexes, and queries that it answers, at a time.
BLOCK_CODES = 1 << 16
BLOCK_QUERIES = 1 << 14

_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.uint32)
_WEIGHTS = np.bitwise_count(_VALUES)
MASKS = [_VALUES[_WEIGHTS == r] for r in range(SEGMENT_BITS + 1)]


@F.pandas_udf(LongType())
def _projected_code(vectors: pd.Series) -> pd.Series:
    """The signs of 64 random projections of each vector, the same ones every time."""
    codes = pd.Series(0, vectors.index, "int64")
    held = vectors[vectors.notna()]
    for size, own in held.groupby(held.map(len)):
        values = np.nan_to_num(np.array([np.asarray(v, float) for v in own]))
        values /= np.maximum(np.abs(values).max(axis=1, keepdims=True), np.finfo(float).tiny)
        above = values @ np.random.default_rng(64).standard_normal((size, 64)) > 0
        codes[own.index] = np.packbits(above, axis=1, bitorder="little").view("<i8")[:, 0]
    return codes


def sign_code(vector: Column) -> Column:
    """64 bits that tell a vector's direction.

    Up to 64 numbers give one bit each, set where the number is above 0. Of longer
    vectors, the bits are the signs of 64 random projections of all numbers.
    Missing numbers, nulls and NaN count as 0.
    """
    def bit(i: int) -> Column:
        value = F.get(vector, F.lit(i)).cast("double")
        above = F.coalesce((value > 0) & ~F.isnan(value), F.lit(False))
        return F.when(above, F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))

    code = bit(0)
    for i in range(1, 64):
        code = code.bitwiseOR(bit(i))
    long = F.size(vector) > 64
    return F.when(long, _projected_code(F.when(long, vector.cast("array<double>")))).otherwise(code)


class SegmentIndex:
    """Distinct codes, sorted once by each of their segments."""

    def __init__(self, codes: np.ndarray, first_ids: np.ndarray):
        self.codes, self.first_ids = codes.view(np.uint64), first_ids
        parts = [self._part(self.codes, s) for s in range(SEGMENTS)]
        self.orders = [np.argsort(part, kind="stable") for part in parts]
        self.starts = [np.searchsorted(part[order], np.arange((1 << SEGMENT_BITS) + 1))
                       for part, order in zip(parts, self.orders)]

    @staticmethod
    def _part(codes, segment: int):
        return (codes >> np.uint64(segment * SEGMENT_BITS)) & np.uint64((1 << SEGMENT_BITS) - 1)

    def nearest(self, query: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` codes nearest to ``query``, ties by smallest id."""
        query = np.array([query], np.int64).view(np.uint64)
        found = np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            places = [found]
            for segment in range(SEGMENTS):
                value = int(self._part(query, segment)[0]) ^ MASKS[radius]
                start = self.starts[segment][value]
                count = self.starts[segment][value + 1] - start
                start, count = start[count > 0], count[count > 0]
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                places.append(self.orders[segment][at])
            found = np.unique(np.concatenate(places))
            distance = np.bitwise_count(self.codes[found] ^ query)
            covered = SEGMENTS * (radius + 1) - 1
            if (distance <= covered).sum() >= min(k, len(self.codes)):
                break
        best = np.lexsort((self.first_ids[found], distance))[:k]
        return found[best], distance[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each of ``queries`` (both ``id``, ``code``).

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance`` in bits;
    ties go to the smaller id. A query's own id is not among its neighbours.
    With fewer rows than ``k``, all are returned. Equal codes are searched once
    however many rows share them. Null codes take no part.
    """
    need = k + 1  # the query itself may be among them
    by_code = Window.partitionBy("code").orderBy("id")
    first = materialize(codes.filter("code is not null").select("code", "id").withColumn(
        "place", F.row_number().over(by_code)).filter(F.col("place") <= need)
        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    asked = materialize(queries.filter("code is not null").select("id", "code"), "asked")
    wanted = asked.select("code").distinct()
    blocks = -(-first.count() // BLOCK_CODES) or 1
    parts = -(-wanted.count() // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int):
        return rows.withColumn(own, F.pmod(F.xxhash64("code"), F.lit(own_parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))))

    indexed = dealt(first.select("code", F.col("ids")[0].alias("first_id")), "block", blocks,
                    "part", parts)
    asking = dealt(wanted, "part", parts, "block", blocks)

    def search(index, questions):
        import pyarrow as pa

        held = SegmentIndex(index["code"].to_numpy(), index["first_id"].to_numpy())
        columns = [[], [], []]
        for query in questions["code"].to_pylist() if len(held.codes) else []:
            places, distances = held.nearest(query, need)
            columns[0].append(np.full(len(places), query))
            columns[1].append(held.codes[places].view(np.int64))
            columns[2].append(distances.astype(np.int32))
        kinds = (np.int64, np.int64, np.int32)
        return pa.table([np.concatenate([*c, np.zeros(0, kind)]) for c, kind in zip(columns, kinds)],
                        names=["asked", "code", "distance"])

    near = indexed.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInArrow(
        search, "asked long, code long, distance int")
    pairs = near.join(first, "code").select("asked", "distance", F.explode("ids").alias("id"))
    by_query = Window.partitionBy("asked").orderBy("distance", "id")
    best = pairs.withColumn("place", F.row_number().over(by_query)).filter(F.col("place") <= need)
    answers = asked.select(F.col("id").alias("query_id"), F.col("code").alias("asked")).join(
        best, "asked").filter(F.col("id") != F.col("query_id"))
    ranked = Window.partitionBy("query_id").orderBy("place")
    return answers.withColumn("rank", F.row_number().over(ranked)).filter(
        F.col("rank") <= k).select("query_id", "rank", "id", "distance")
