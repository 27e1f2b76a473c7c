"""Vectors as short codes: the numbers of the nearest codebook entries to their parts.

Codebooks are fitted in rounds over all vectors, in whole numbers, so that the
result is the same wherever the work is done. The parts of the vectors lie in
small blocks, sorted along a Hilbert curve, that know their bounding box and
sum. The distances from a box to the entries leave a shortlist for its block;
often one entry, which then takes the whole sum, and else few to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# A number x becomes the whole number below SCALE * x, at most LARGEST away from 0.
SCALE = 256
LARGEST = 1 << 24
# Vectors that are sorted together, and points of a block.
SORTED_VECTORS = 1 << 14
BLOCK_POINTS = 16


def finite(vector: str) -> Column:
    """True where a vector is not null and holds no null or non-finite number."""
    return F.coalesce(F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (
        F.abs(x.cast("double")) != float("inf"))), F.lit(False))


def whole_parts(vectors: list, parts: int) -> np.ndarray:
    """The vectors' whole numbers, by vector and part; zeros fill up a length that doesn't divide."""
    values = np.array(vectors, np.float64).reshape(len(vectors), -1)
    whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, -1)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of ``points`` (by point and axis) along a Hilbert curve."""
    points = points[:, :62]
    axes = points.shape[1]
    if not axes or not len(points):
        return np.arange(len(points))
    bits = min(10, 62 // axes)
    low = points.min(axis=0)
    shift = max(0, int((points.max(axis=0) - low).max()).bit_length() - bits)
    x = ((points - low) >> shift).T.copy()
    # Turn the axes of each cell as the curve runs through it, from large cells to small ones.
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in range(axes):
            far = (x[axis] >> bit) & 1 == 1
            swapped = np.where(far, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(far, below, swapped)
            x[axis] ^= swapped
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(1, bits):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros_like(turned)
    for bit in reversed(range(bits)):
        for axis in range(axes):
            place = (place << 1) | (((x[axis] ^ turned) >> bit) & 1)
    return np.argsort(place, kind="stable")


class PartBlocks:
    """The points of one part of some vectors, in flat blocks with their boxes and sums."""

    def __init__(self, points: np.ndarray, boxes: np.ndarray, count: int):
        """Points by block, and each block's least and greatest coordinates and sum.

        Of all points, ``count`` are real; the last one is repeated to fill its block.
        """
        self.points, self.count = points.astype(np.int64), count
        self.low, self.high, self.sums = boxes[:, 0], boxes[:, 1], boxes[:, 2]
        self.sizes = np.minimum(BLOCK_POINTS, count - BLOCK_POINTS * np.arange(len(points)))

    @classmethod
    def build(cls, points: np.ndarray) -> PartBlocks:
        """Blocks of ``points``, which are given in their order along the curve."""
        filled = np.concatenate([points, np.repeat(points[-1:], -len(points) % BLOCK_POINTS, axis=0)])
        filled = filled.reshape(-1, BLOCK_POINTS, points.shape[1])
        sums = np.add.reduceat(points, np.arange(0, len(points), BLOCK_POINTS), axis=0)
        return cls(filled, np.stack([filled.min(axis=1), filled.max(axis=1), sums], axis=1), len(points))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block and entry, whether the entry may be the nearest to a point of the block."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def compare(self, entries: np.ndarray, listed: np.ndarray, blocks: np.ndarray) -> Iterator[tuple]:
        """Some of ``blocks`` at a time, with the nearest entry to each point and its squared distance.

        Blocks with shortlists of one length go together. Of entries equally near,
        the first is taken.
        """
        lengths = listed[blocks].sum(axis=1)
        for length in np.unique(lengths):
            own = blocks[lengths == length]
            chosen = np.nonzero(listed[own])[1].reshape(-1, length)
            away = self.points[own][:, :, None] - entries[chosen][:, None]
            distance = (away * away).sum(axis=3)
            nearest = distance.argmin(axis=2)
            yield own, np.take_along_axis(chosen, nearest, axis=1), distance.min(axis=2)

    def entry_sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        counts, sums = np.zeros(len(entries), np.int64), np.zeros_like(entries)
        listed = self.shortlists(entries)
        decided = listed.sum(axis=1) == 1
        entry = listed[decided].argmax(axis=1)
        np.add.at(counts, entry, self.sizes[decided])
        np.add.at(sums, entry, self.sums[decided])
        for blocks, nearest, _ in self.compare(entries, listed, np.flatnonzero(~decided)):
            real = np.arange(BLOCK_POINTS) < self.sizes[blocks, None]
            np.add.at(counts, nearest[real], 1)
            np.add.at(sums, nearest[real], self.points[blocks][real])
        return counts, sums

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each point, and its squared distance."""
        entry, error = np.zeros((2, *self.points.shape[:2]), np.int64)
        listed = self.shortlists(entries)
        for blocks, nearest, distance in self.compare(entries, listed, np.arange(len(listed))):
            entry[blocks], error[blocks] = nearest, distance
        return entry.ravel()[:self.count], error.ravel()[:self.count]


def stored_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Thousands of vectors a row: ids, labels, and for each part the order and blocks of its points."""
    def store(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, SORTED_VECTORS):
                own = batch.slice(at, SORTED_VECTORS)
                points = whole_parts(own.column("embedding").to_pylist(), parts).swapaxes(0, 1)
                orders = [hilbert_order(part) for part in points]
                blocks = [PartBlocks.build(part[order]) for part, order in zip(points, orders)]
                ends = pa.array([0, own.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(ends, own.column("vec_id")),
                    pa.ListArray.from_arrays(ends, own.column("label")),
                    pa.array([np.array(orders, np.int32).tobytes()]),
                    pa.array([np.array([b.points for b in blocks], np.int32).tobytes()]),
                    pa.array([np.array([[b.low, b.high, b.sums] for b in blocks]).swapaxes(1, 2).tobytes()])],
                    ["vec_ids", "labels", "orders", "points", "boxes"])

    kinds = dict(vectors.dtypes)
    return materialize(vectors.mapInArrow(
        store, f"vec_ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, orders binary, "
        "points binary, boxes binary"), "vector-blocks")


def read_blocks(batch, row: int, parts: int) -> list[PartBlocks]:
    """The blocks of each part in one stored row."""
    count = len(batch.column("vec_ids")[row])
    size = -(-count // BLOCK_POINTS)
    points = np.frombuffer(batch.column("points")[row].as_py(), np.int32).reshape(parts, size, BLOCK_POINTS, -1)
    boxes = np.frombuffer(batch.column("boxes")[row].as_py(), np.int64).reshape(parts, size, 3, -1)
    return [PartBlocks(own, box, count) for own, box in zip(points, boxes)]


def next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it.

    Tasks return one sum for each number of the codebooks, whatever they read.
    """
    parts, entries, length = codebooks.shape

    def add_up(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counts, sums = np.zeros((parts, entries), np.int64), np.zeros_like(codebooks)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, own in enumerate(read_blocks(batch, row, parts)):
                    count, total = own.entry_sums(codebooks[part])
                    counts[part] += count
                    sums[part] += total
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(codebooks.size)), pa.array(np.repeat(counts.ravel(), length)),
             pa.array(sums.ravel())], ["place", "points", "total"])

    columns = blocks.select("vec_ids", "points", "boxes")
    added = columns.mapInArrow(add_up, "place long, points long, total long").groupBy("place").agg(
        F.sum("points").alias("points"), F.sum("total").alias("total"))
    after = codebooks.copy().ravel()
    for row in added.filter("points > 0").collect():
        after[row["place"]] = row["total"] // row["points"]
    return after.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of every usable row of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    Numbers become whole ones, ``SCALE`` times as large and rounded down, at most
    ``LARGEST`` away from 0; vectors are cut into ``parts`` of one length. A
    part's codebook starts as that part of the vectors with the smallest ids and
    moves ``rounds`` times to the means of what is nearest to its entries; an
    entry nearest to nothing stays. The rows have ``vec_id``, ``label``, ``code``
    (one byte for each part: its entry, the first of several equally near) and
    ``error`` (squared distances, summed). Codebooks are numbers by part, entry
    and place. Vectors that are null or empty, hold null or non-finite numbers,
    or differ in length from the one with the smallest id are left out. Repeated
    rows count each on their own; an empty table gives no rows and no entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so there are 1 to 256 entries")
    usable = vectors.select("vec_id", "embedding", "label").filter(finite("embedding")).filter(
        F.size("embedding") > 0)
    by_id = (F.col("vec_id").asc_nulls_last(), F.col("embedding"))
    first = usable.orderBy(*by_id).select(F.size("embedding")).first()
    usable = usable.filter(F.size("embedding") == (first[0] if first else 0))
    start = [row["embedding"] for row in usable.orderBy(*by_id).limit(entries).collect()]
    codebooks = whole_parts(start, parts).swapaxes(0, 1) if start else np.zeros((parts, 0, 0), np.int64)
    blocks = stored_blocks(usable, parts)
    for _ in range(rounds if start else 0):
        codebooks = next_codebooks(blocks, codebooks)

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = (batch.column(name)[row].values for name in ("vec_ids", "labels"))
                orders = np.frombuffer(batch.column("orders")[row].as_py(), np.int32).reshape(parts, -1)
                codes, errors = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, own in enumerate(read_blocks(batch, row, parts)):
                    entry, error = own.assign(codebooks[part])
                    codes[orders[part], part] = entry
                    errors[orders[part]] += error
                code = pa.Array.from_buffers(pa.binary(parts), len(ids), [None, pa.py_buffer(codes.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, code.cast(pa.binary()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return blocks.mapInArrow(
        encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"), codebooks
