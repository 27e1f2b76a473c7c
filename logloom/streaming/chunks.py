"""Chunk reassembly across micro-batches, with the waiting chunks in Spark's state store.

Each group of chunks is a key of the state. A complete group is passed on at
once. An incomplete one is given up when datagrams have arrived that are later
than its window by ``PATIENCE_SECONDS``; until then pieces from a slow relay
still join it. State lives in the stream's checkpoint, so a restart goes on where
the last finished micro-batch ended.

A decided group is remembered for ``REMEMBERED_SECONDS`` after that, so that
further copies of its chunks do not open it again. Then its key is dropped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from logloom.sources import wire as W

# Python workers may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATIENCE_SECONDS = 600
REMEMBERED_SECONDS = 86_400
WINDOW = W.CHUNK_WINDOW_SECONDS * 1_000_000
CHUNK_STATE = "received long, seq int, payload binary, count int, body binary"
UNIT = "sender string, received long, payload binary, chunks int, error string"
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Datagrams that are no chunks tell the time as well.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}


class Chunk(NamedTuple):
    """A chunk as the state holds it; the least one of a group came first."""

    received: int  # microseconds since 1970
    seq: int
    payload: bytes
    count: int
    body: bytes


class ChunkGroup(StatefulProcessor):
    """The chunks of one message: kept until it is complete or given up."""

    def __init__(self, remembered: int):
        self.remembered = remembered

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", CHUNK_STATE)
        self.decided = handle.getValueState("decided", "count int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        sender = key[0]
        new = [self.chunk(row[name] for name in Chunk._fields) for row in rows]
        if self.decided.exists():
            # A copy for a decided group only counts where it contradicts the group.
            count = self.decided.get()[0]
            yield from (self.unit(sender, c, "bad_chunk") for c in new if c.count != count)
            return
        chunks = self.kept() + new
        first = min(chunks)
        pieces: dict[int, Chunk] = {}
        for c in chunks:
            if c.count == first.count and c.received <= first.received + WINDOW:
                pieces[c.seq] = min(c, pieces.get(c.seq, c))
        if len(pieces) == first.count:
            whole = b"".join(pieces[seq].body for seq in sorted(pieces))
            yield Row(sender=sender, received=first.received, payload=whole, chunks=first.count, error=None)
            yield from self.decide(sender, chunks, timerValues)
        else:
            self.waiting.put(chunks)
            self.set_timer(first.received + WINDOW, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.decided.exists():
            self.decided.clear()
        elif chunks := self.kept():
            yield self.unit(key[0], min(chunks), "incomplete")
            yield from self.decide(key[0], chunks, timerValues)

    @staticmethod
    def chunk(values) -> Chunk:
        return Chunk(*(bytes(v) if isinstance(v, bytearray) else v for v in values))

    def kept(self) -> list[Chunk]:
        return [*map(self.chunk, self.waiting.get())] if self.waiting.exists() else []

    def decide(self, sender, chunks: list[Chunk], timerValues) -> Iterator[Row]:
        """Forget the chunks, remember the group, and report those that contradict it."""
        first = min(chunks)
        self.waiting.clear()
        self.decided.update((first.count,))
        self.set_timer(first.received + self.remembered * 1_000_000, timerValues)
        yield from (self.unit(sender, c, "bad_chunk") for c in chunks if c.count != first.count)

    def set_timer(self, at: int, timerValues) -> None:
        """Replace the group's timer; one in the past would never ring."""
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(max(at // 1000, timerValues.getCurrentWatermarkInMs() + 1))

    @staticmethod
    def unit(sender, chunk: Chunk, error: str) -> Row:
        return Row(sender=sender, received=chunk.received, payload=chunk.payload, chunks=None, error=error)

    def close(self) -> None:
        pass


def decided_stream(datagrams: DataFrame, patience: int = PATIENCE_SECONDS,
                   remembered: int = REMEMBERED_SECONDS) -> DataFrame:
    """Units (see :func:`logloom.sources.wire.decided_units`) of a datagram stream, as they are decided.

    Chunks received over ``patience`` seconds before the latest datagram are left
    out: their groups have been given up.
    """
    classified = W.classify_datagrams(datagrams.withWatermark("received_at", f"{patience} seconds"))
    chunks = classified.filter("chunk_ok").withColumn("received", F.unix_micros("received_at"))
    groups = chunks.groupBy("sender", "msg_id").transformWithState(
        ChunkGroup(remembered), UNIT, "Append", "EventTime").select(
        "sender", F.timestamp_micros("received").alias("received_at"), "payload", "chunks", "error")
    return W.single_units(classified).unionByName(groups)


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Queries started inside the block keep ``STREAM_CONF``; the session does not."""
    before = {name: spark.conf.get(name, None) for name in STREAM_CONF}
    try:
        for name, value in STREAM_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def give_up_waiting(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rejects of all groups that still wait in a stopped stream's checkpoint.

    For a capture that has ended; a live stream gives them up by itself.
    """
    with stream_settings(spark):
        state = spark.read.format("statestore").option("stateVarName", "waiting").load(checkpoint)
        chunks = state.select(F.col("key.sender").alias("sender"), F.col("key.msg_id").alias("msg_id"),
                              F.timestamp_micros("list_element.received").alias("received_at"), "list_element.*")
        members = W.chunk_members(chunks)
        return W.group_units(W.chunk_groups(members)).unionByName(W.contradicting_units(members))
