"""Scores of texts under a hierarchical Pitman-Yor language model of word pairs.

Words are drawn from restaurants, one for each preceding word, that share a
parent for the whole corpus, whose own parent gives every word the same chance.
The end of a text also stands before its first word. Customers are seated by
Gibbs sampling: given its customers, a word's number of tables is drawn anew
while the totals of the last pass stay. Scores average the chances under
several seatings.

Documents are dealt into blocks. Each block counts its own word pairs, and the
pairs are dealt by hash into shards that add them up. A block is sent back the
totals it can't know itself, so neither the pairs nor the vocabulary are ever
held whole by one machine. A draw depends on the pair and the pass alone, so
blocks find the same seating again without being sent it. Words and pairs are
known by 64-bit hashes.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.tokens import Numbers
from logloom.session import materialize

BLOCK_BYTES = 12 << 20
# Discount and strength of the restaurants of preceding words and of their parent.
CONTEXT = (0.7, 10.0)
PARENT = (0.7, 100.0)
# Passes over the word pairs before a seating counts, and seatings that count.
BURN_IN = 2
SEATINGS = 3
# Tables of up to so many customers are drawn exactly, later ones in growing groups.
EXACT_CUSTOMERS = 64
END = b""  # the end of a text; no word is empty

# Kinds of rows that counting gives.
REPEATED, WORD, TOTALS, ASKED = range(4)
COUNTED = ("kind int, block long, id long, next long, n long, followers long, preceders long, "
           "keys binary, counts binary")
# Tables in a word's restaurant and its chance at the parent, before and after each seating.
STATES = [f"{name}{s}" for s in range(SEATINGS + 1) for name in ("tables", "chance")]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def uniform(keys: np.ndarray, number: int) -> np.ndarray:
    """A random number between 0 and 1 for each key, another one for each ``number``."""
    step = np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return ((mix(keys + step) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def poisson(mean: np.ndarray, keys: np.ndarray, number: int) -> np.ndarray:
    """Poisson numbers; large ones from the normal distribution."""
    chance, angle = uniform(keys, number), uniform(keys, number + 1)
    normal = np.sqrt(-2 * np.log(chance)) * np.cos(2 * np.pi * angle)
    found = np.maximum(np.rint(mean + np.sqrt(mean) * normal), 0.0)
    small = np.flatnonzero(mean < 30)
    term = np.exp(-mean[small])
    below, count = term.copy(), np.zeros(len(small))
    for k in range(1, 100):
        count += chance[small] > below
        term *= mean[small] / k
        below += term
    found[small] = count
    return found


class Block:
    """The texts of a block as numbered words and distinct word pairs."""

    def __init__(self, texts: list[bytes | None]):
        from pandas.util import hash_array

        numbers = Numbers()
        numbers[END]
        rows = []
        for text in texts:
            words = (text or b"").lower().split()
            words.append(END)
            rows.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        self.lengths = np.array([len(row) for row in rows], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.row = np.concatenate([np.zeros(0, np.int32), *rows])
        # The end of a text is number 0, so what lies before each text is one as well.
        pairs = np.concatenate([[0], self.row[:-1]])[:len(self.row)] * np.int64(len(numbers)) + self.row
        pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.before, self.word = np.divmod(pairs, len(numbers))
        self.ids = hash_array(np.array(list(numbers), object), categorize=False)
        self.keys = pair_keys(self.ids[self.before], self.ids[self.word])

    def dealt(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs' order by shard and words, which the order of texts doesn't change, and the shards' ends."""
        shard = ((self.keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
        rank = np.argsort(np.argsort(self.ids))
        order = np.argsort((shard * len(rank) + rank[self.before]) * len(rank) + rank[self.word])
        return order, np.cumsum(np.bincount(shard, minlength=shards))

    def trained(self, training: np.ndarray) -> np.ndarray:
        """How often the training texts hold each pair."""
        used = np.repeat(training, self.lengths)
        return np.bincount(self.pair[used], minlength=len(self.keys))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of a value for every token."""
        return np.add.reduceat(values, self.starts) if len(self.starts) else np.zeros(0)


@dataclass
class Totals:
    """Distinct words, and the customers and tables of the parent."""

    words: int
    customers: float
    tables: float

    def new_table(self) -> float:
        """Weight of a new table at the parent for any one word."""
        return (PARENT[1] + PARENT[0] * self.tables) / (self.words + 1)

    def chance(self, customers, tables):
        """Chance at the parent of a word with so many customers and tables there."""
        return (customers - PARENT[0] * tables + self.new_table()) / (PARENT[1] + self.customers)


def stirling_logs(discount: float) -> np.ndarray:
    """Logarithms of the number of ways (weighted by ``discount``) to seat n customers at t tables."""
    size = EXACT_CUSTOMERS + 1
    logs = np.full((size, size), -np.inf)
    logs[0, 0] = 0.0
    for n in range(size - 1):
        stay = np.maximum(n - discount * np.arange(size), 0.0)
        with np.errstate(divide="ignore"):
            logs[n + 1] = np.logaddexp(np.concatenate([[-np.inf], logs[n, :-1]]),
                                       logs[n] + np.log(stay))
    return logs


def draw_tables(customers: np.ndarray, new: np.ndarray, discount: float, keys: np.ndarray,
                number: int) -> np.ndarray:
    """Tables of each key in pass ``number``, given its ``customers`` and the weight of a ``new`` table."""
    logs, number = stirling_logs(discount), number << 8
    tables = np.minimum(customers, 1).astype(float)
    several = np.flatnonzero(customers > 1)
    several = several[np.argsort(customers[several], kind="stable")]
    for at in range(0, len(several), 1 << 14):
        own = several[at:at + (1 << 14)]
        held = np.minimum(customers[own], EXACT_CUSTOMERS)
        counts = np.arange(held[-1] + 1)
        weight = logs[held, :len(counts)] + counts * np.log(new[own])[:, None]
        weight = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
        tables[own] = (weight < (uniform(keys[own], number) * weight[:, -1])[:, None]).sum(axis=1)
    seated = EXACT_CUSTOMERS
    while len(more := np.flatnonzero(customers > seated)):
        number += 2
        group = np.minimum(customers[more] - seated, seated)
        chance = new[more] / (new[more] + seated - discount * tables[more])
        tables[more] += np.minimum(poisson(group * chance, keys[more], number), group)
        seated *= 2
    return tables


def pair_tables(customers, context_tables, chance, keys, number: int) -> np.ndarray:
    """Tables of word pairs, given the tables of their restaurants and the words' chances at the parent."""
    new = (CONTEXT[1] + CONTEXT[0] * context_tables.astype(float)) * chance
    return draw_tables(customers, new, CONTEXT[0], keys, number)


def pair_chances(customers, tables, context_customers, context_tables, chance) -> np.ndarray:
    """Chances of words after the word before them."""
    discount, strength = CONTEXT
    return (customers - discount * tables + (strength + discount * context_tables) * chance) / (
        strength + context_customers)


def _sums(ids: np.ndarray, *values) -> tuple[np.ndarray, ...]:
    """Distinct ids with the sums of their values."""
    ids, place = np.unique(ids, return_inverse=True)
    return ids, *(np.bincount(place, value, len(ids)).astype(np.int64) for value in values)


def count_pairs(dealt: DataFrame, shards: int) -> DataFrame:
    """Totals of the word pairs of training texts, as rows of several kinds.

    ``REPEATED``: a pair (``id``, ``next``) that occurs ``n`` times, more than
    once. ``WORD``: a part of a word's count ``n`` and of its distinct followers
    and preceders. ``TOTALS``: the counts of a block's pairs in shard ``id``, in
    the order in which it sent them. ``ASKED``: the words of a block.
    """
    def count(key, table):
        import pyarrow as pa

        block = Block(table["text"].to_pylist())
        counts = block.trained(table["training"].to_numpy())
        order, ends = block.dealt(shards)
        parts = np.split(order, ends[:-1])
        number = key[0].as_py()
        return pa.table([
            pa.array([*range(shards), -1 - number], pa.int64()),
            pa.array([number] * (shards + 1), pa.int64()),
            pa.array([*(block.ids[block.before[p]].tobytes() for p in parts), b""], pa.binary()),
            pa.array([*(block.ids[block.word[p]].tobytes() for p in parts), block.ids.tobytes()], pa.binary()),
            pa.array([*(counts[p].astype("<u4").tobytes() for p in parts), b""], pa.binary())],
            names=["shard", "block", "before", "words", "counts"])

    def add_up(key, table):
        import pyarrow as pa

        schema = pa.schema([("kind", pa.int32()), *((n, pa.int64()) for n in (
            "block", "id", "next", "n", "followers", "preceders")), ("keys", pa.binary()), ("counts", pa.binary())])

        def rows(kind, **columns):
            size = len(next(iter(columns.values())))
            return pa.table([pa.array(np.full(size, kind, np.int32)) if f.name == "kind" else
                             pa.array(columns[f.name], f.type) if f.name in columns else
                             pa.nulls(size, f.type) for f in schema], schema=schema)

        blocks = table["block"].to_pylist()
        if key[0].as_py() < 0:
            return rows(ASKED, block=blocks, keys=table["words"].to_pylist())
        before, words, counts = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (
            ("before", np.uint64), ("words", np.uint64), ("counts", "<u4")))
        keys = pair_keys(before, words)
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        total = np.bincount(place, counts, len(first)).astype(np.int64)
        ends = np.cumsum([len(x) // 4 for x in table["counts"].to_pylist()])
        answers = [total[place[start:end]].astype("<u4").tobytes() for start, end in zip([0, *ends], ends)]
        held = total > 0
        before, words, total = before[first[held]].view(np.int64), words[first[held]].view(np.int64), total[held]
        ids, n, preceders = _sums(words, total, np.ones(len(words)))
        contexts, followers = _sums(before, np.ones(len(before)))
        more = total > 1
        return pa.concat_tables([
            rows(REPEATED, id=before[more], next=words[more], n=total[more]),
            rows(WORD, id=ids, n=n, preceders=preceders),
            rows(WORD, id=contexts, followers=followers),
            rows(TOTALS, block=blocks, id=np.full(len(blocks), key[0].as_py()), counts=answers)])

    parts = dealt.groupBy("block").applyInArrow(
        count, "shard long, block long, before binary, words binary, counts binary")
    return materialize(parts.groupBy("shard").applyInArrow(add_up, COUNTED), "word-pairs")


def seat_parent(words: DataFrame, totals: Totals, number: int) -> DataFrame:
    """Add the ``parent_tables`` of every word, given its customers there."""
    def seat(batches):
        import pyarrow as pa

        for batch in batches:
            customers = batch.column("customers").to_numpy()
            tables = draw_tables(customers, np.full(len(customers), totals.new_table()), PARENT[0],
                                 batch.column("id").to_numpy().view(np.uint64), number)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)],
                                             [*batch.schema.names, "parent_tables"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in words.dtypes)
    return words.mapInArrow(seat, f"{kinds}, parent_tables double")


def seat_pairs(repeated: DataFrame, states: DataFrame, number: int) -> DataFrame:
    """Tables beyond the first of each repeated pair, added up by restaurant and by word."""
    def seat(batches):
        import pyarrow as pa

        for batch in batches:
            before, words = (batch.column(name).to_numpy() for name in ("id", "next"))
            tables = pair_tables(batch.column("n").to_numpy(), batch.column("tables").to_numpy(),
                                 batch.column("chance").to_numpy(),
                                 pair_keys(before.view(np.uint64), words.view(np.uint64)), number) - 1
            more = tables > 0
            (a, out), (b, into) = _sums(before[more], tables[more]), _sums(words[more], tables[more])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in (
                    (a, b), (out, np.zeros_like(into)), (np.zeros_like(out), into))],
                ["id", "more_tables", "more_customers"])

    joined = repeated.join(states.select("id", "tables"), "id").join(
        states.select(F.col("id").alias("next"), "chance"), "next")
    return joined.select("id", "next", "n", "tables", "chance").mapInArrow(
        seat, "id long, more_tables long, more_customers long").groupBy("id").agg(
        F.sum("more_tables").alias("more_tables"), F.sum("more_customers").alias("more_customers"))


def fit_words(counted: DataFrame) -> tuple[DataFrame, list[Totals]]:
    """Every training word's count ``n`` and ``STATES``, and the parent's totals in those states."""
    words = materialize(counted.filter(F.col("kind") == WORD).groupBy("id").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n", "followers", "preceders"))),
        "vocabulary")
    repeated = counted.filter(F.col("kind") == REPEATED).select("id", "next", "n")
    size = words.count()
    totals, history, kept = Totals(size, 0.0, float(size)), [], []
    seated = words.select("id", F.col("followers").alias("tables"), F.col("preceders").alias("customers"))
    for number in range(BURN_IN + SEATINGS + 1):
        seated = materialize(seat_parent(seated, totals, number), "seated-words")
        sums = seated.agg(F.sum("customers"), F.sum("parent_tables")).first()
        totals = Totals(size, float(sums[0] or 0), sums[1] or 0.0)
        states = seated.select("id", F.col("tables").cast("float").alias("tables"), totals.chance(
            F.col("customers"), F.col("parent_tables")).cast("float").alias("chance"))
        if number >= BURN_IN:
            kept.append(states)
            history.append(totals)
        if number < BURN_IN + SEATINGS:
            seated = words.join(seat_pairs(repeated, states, number), "id", "left").select(
                "id", (F.col("followers") + F.coalesce("more_tables", F.lit(0))).alias("tables"),
                (F.col("preceders") + F.coalesce("more_customers", F.lit(0))).alias("customers"))
    fitted = words.select("id", "n")
    for s, states in enumerate(kept):
        fitted = fitted.join(states.toDF("id", f"tables{s}", f"chance{s}"), "id")
    return fitted, history


@contextmanager
def short_shuffles(spark: SparkSession):
    """Inside the block, the shuffle files of a query go when it ends, not at some later time."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (``doc_id``, ``text``).

    The model learns from the rows where ``training`` is true. Tokens are runs
    without ASCII white space, A-Z lower-cased, then one end of text. Returns
    ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that training
    texts hold), ``train_tokens``, ``base_score`` (under smoothed word counts)
    and ``score`` (under the model). All words that training texts lack are one
    further word to both. A null text is empty, which leaves its end. Repeated
    rows count and score each on their own; an empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    with short_shuffles(docs.sparkSession):
        counted = count_pairs(dealt, 2 * blocks)
        fitted, history = fit_words(counted)
        fitted = materialize(fitted, "fitted-words")
    tokens = fitted.agg(F.sum("n")).first()[0] or 0
    words = history[0].words
    unknown = [x for totals in history for x in (0.0, totals.chance(0, 0))]

    def split(batches):
        import pyarrow as pa

        for batch in batches:
            for block, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(keys, np.int64)
                for at in range(0, len(ids), 1 << 16):
                    own = ids[at:at + (1 << 16)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), block)), pa.array(own)], ["block", "id"])

    asked = counted.filter(F.col("kind") == ASKED).select("block", "keys").mapInArrow(
        split, "block long, id long")
    sent = asked.join(fitted, "id").unionByName(
        counted.filter(F.col("kind") == TOTALS).select("block", "id", "counts"), allowMissingColumns=True)
    shards = 2 * blocks

    def score(table, known):
        import pyarrow as pa
        import pyarrow.compute as pc

        block = Block(table["text"].to_pylist())
        is_total = pc.is_valid(known["counts"])
        totals = known.filter(is_total).sort_by("id")
        customers = np.zeros(len(block.keys), np.int64)
        customers[block.dealt(shards)[0]] = np.frombuffer(b"".join(totals["counts"].to_pylist()), "<u4")
        known = known.filter(pc.invert(is_total))
        order = np.argsort(block.ids)
        place = order[np.searchsorted(block.ids, known["id"].to_numpy().view(np.uint64), sorter=order)]
        n = np.zeros(len(block.ids), np.int64)
        n[place] = known["n"].to_numpy()
        states = []
        for name, value in zip(STATES, unknown):
            states.append(np.full(len(n), value, np.float32))
            states[-1][place] = known[name].to_numpy()
        mean = np.zeros(len(customers))
        for s in range(SEATINGS):
            before, chance, after, new_chance = states[2 * s:2 * s + 4]
            tables = pair_tables(customers, before[block.before], chance[block.word], block.keys, BURN_IN + s)
            mean += pair_chances(customers, tables, n[block.before], after[block.before].astype(float),
                                 new_chance[block.word]) / SEATINGS
        plain = np.log10((n + 0.1) / (tokens + 0.1 * (words + 1)))
        return pa.table([table["doc_id"], table["training"], pa.array(block.lengths),
                         pa.array(block.sums((n[block.row] > 0).astype(np.int64)), pa.int64()),
                         pa.array(block.sums(plain[block.row]), pa.float64()),
                         pa.array(block.sums(np.log10(mean)[block.pair]), pa.float64())],
                        names=["doc_id", "training", "n_tokens", "n_known", "base_score", "score"])

    scored = dealt.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        score, "doc_id long, training boolean, n_tokens long, n_known long, base_score double, "
        "score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
