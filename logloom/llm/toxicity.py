"""Toxicity of documents by a small convolutional network.

Words are vectors summed from hashed pieces: the word and its first letters,
so that unseen forms of a known stem are near it. Filters of several widths
slide over the text, each keeps its largest response, and a logistic layer
weighs these. The score is shifted by a threshold for the language that the
text's function words show, so that 0.5 always divides the classes.

All labelled texts train it. More than one task should hold are dealt into parts:
each part trains a copy of the same first network, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.languages import LANGUAGE_OF
from logloom.llm.tokens import Numbers
from logloom.session import materialize

# Labelled documents that train one copy of the network.
PART_ROWS = 6_000
BUCKETS = 1 << 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
STEM_BYTES = (4, 5, 6)
# Passes over the training texts, and the least number of batches in all.
EPOCHS = 5
LEAST_BATCHES = 400
BATCH = 32
# Texts of either class that a language needs aside for a threshold of its own.
LEAST_OF_CLASS = 20
SEED = 7
# Logits are counted in steps of this size when thresholds for many texts are sought.
LOGIT_STEP = 1e-3
# Words a task remembers; beyond it the memory is emptied and refilled.
REMEMBERED_WORDS = 250_000

_SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Lower-case runs of letters and digits of the whole text."""
    return text.lower().translate(_SEPARATORS).split()


def word_buckets(word: bytes) -> list[int]:
    """Hash buckets of a word and of its first letters."""
    return [crc32(word) % BUCKETS, *(crc32(word[:n], n) % BUCKETS for n in STEM_BYTES)]


@dataclass
class ToxicityModel:
    """Parameters of the network; ``thresholds`` are logits by language, first the general one."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # for each width: width x DIMENSIONS x FILTERS
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray

    def responses(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        for own in self.filters:
            places = len(vectors) - len(own) + 1
            yield sum(vectors[j:j + places] @ own[j] for j in range(len(own)))

    def parameters(self) -> np.ndarray:
        """All that training changes, in rows as long as a word's vector; first the buckets' vectors."""
        rest = np.concatenate([*(own.ravel() for own in self.filters), self.weights, [self.bias]])
        return np.concatenate([self.embedding, np.resize(rest, (-(-len(rest) // DIMENSIONS), DIMENSIONS))])

    def with_parameters(self, rows: np.ndarray) -> ToxicityModel:
        """A network like this one, but with these :meth:`parameters`."""
        rest, filters = rows[BUCKETS:].ravel(), []
        for own in self.filters:
            filters.append(rest[:own.size].reshape(own.shape).astype(np.float32))
            rest = rest[own.size:]
        size = len(self.weights)
        return ToxicityModel(rows[:BUCKETS].astype(np.float32), filters, rest[:size].astype(np.float32),
                             float(rest[size]), self.thresholds)


def _language(counts: np.ndarray) -> np.ndarray:
    return np.where(counts[1:].any(), counts[1:].argmax() + 1, 0)


class _Corpus:
    """Training texts as word numbers, padded so that every filter fits."""

    def __init__(self, texts: list[bytes]):
        numbers = Numbers()
        numbers[b""]
        pad = [0] * (max(WIDTHS) - 1)
        self.rows = [np.array([*map(numbers.__getitem__, split_words(text)), *pad, 0], np.int32)
                     for text in texts]
        self.buckets = np.array([word_buckets(word) for word in numbers], np.int32)
        codes = np.array([LANGUAGE_OF.get(word, 0) for word in numbers])
        self.languages = np.array([_language(np.bincount(codes[row], minlength=5))
                                   for row in self.rows], int)

    def held(self, labels: np.ndarray, rows) -> np.ndarray:
        """How many of these clean and toxic texts hold each bucket."""
        held = np.zeros((2, BUCKETS))
        for i in rows:
            held[int(labels[i]), np.unique(self.buckets[np.unique(self.rows[i])])] += 1
        return held

    def logits(self, model: ToxicityModel, rows) -> np.ndarray:
        return np.array([_logit(model, model.embedding[self.buckets[self.rows[i]]].sum(axis=1))
                         for i in rows])


def first_network(held: np.ndarray, share: float, draw: np.random.Generator) -> ToxicityModel:
    """The network before training, given :meth:`_Corpus.held` and the share of toxic texts.

    The first dimension of each bucket is how much more often toxic texts hold it.
    """
    share = min(0.99, max(0.01, share))
    embedding = draw.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] += np.log((held[1] + 4 * share) / (held[0] + 4 * (1 - share))
                              * (1 - share) / share) / 4
    embedding[word_buckets(b"")] = 0
    filters = [draw.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32)
               for width in WIDTHS]
    for own in filters:
        own[0, 0] += 1
    return ToxicityModel(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.3, np.float32),
                         float(np.log(share / (1 - share))) - 1, np.zeros(5))


def fit_network(texts: list[bytes], labels: np.ndarray, seed: int = SEED) -> ToxicityModel:
    """Train the network on whole ``texts`` with ``labels`` 0 or 1.

    A quarter of the texts is kept aside for the thresholds.
    """
    draw = np.random.default_rng(seed)
    corpus = _Corpus(texts)
    order = draw.permutation(len(texts))
    aside, rest = np.split(order, [len(order) // 4])
    model = first_network(corpus.held(labels, rest), labels[rest].mean() if len(rest) else 0.5, draw)
    if not len(rest):
        model.weights[:] = 0
        return model
    refine(model, corpus, labels, rest, draw)
    model.thresholds = _thresholds(corpus.logits(model, aside), labels[aside], np.ones(len(aside)),
                                   corpus.languages[aside])
    return model


def refine(model: ToxicityModel, corpus: _Corpus, labels: np.ndarray, rest: np.ndarray,
           draw: np.random.Generator) -> None:
    """Train ``model`` in place on the texts ``rest`` of ``corpus``."""
    embedding, filters = model.embedding, model.filters
    squares = [np.full_like(x, 1e-3) for x in (embedding[:, 0], *filters, model.weights)]

    def step(values, sums, gradient, rate):
        sums += gradient * gradient
        values -= rate * gradient / np.sqrt(sums)

    for _ in range(max(EPOCHS, -(-LEAST_BATCHES * BATCH // len(rest)))):
        for batch in np.array_split(draw.permutation(rest), max(1, len(rest) // BATCH)):
            slopes = [np.zeros_like(own) for own in filters]
            weight_slope, bias_slope, changes = np.zeros_like(model.weights), 0.0, []
            for i in batch:
                buckets = corpus.buckets[corpus.rows[i]]
                vectors = embedding[buckets].sum(axis=1)
                found = list(model.responses(vectors))
                best = [own.argmax(axis=0) for own in found]
                pooled = np.concatenate([own.max(axis=0) for own in found])
                active = np.maximum(pooled, 0)
                error = _chance(active @ model.weights + model.bias) - labels[i]
                weight_slope += error * active
                bias_slope += error
                back = (error * model.weights * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
                for own, slope, at, push in zip(filters, slopes, best, back):
                    for j in range(len(own)):
                        slope[j] += vectors[at + j].T * push
                        changes.append((buckets[at + j], (own[j] * push).T))
            places = np.concatenate([b for b, _ in changes])
            pushes = np.concatenate([p for _, p in changes])
            unique, back_to = np.unique(places, return_inverse=True)
            total = np.zeros((len(unique), DIMENSIONS), np.float32)
            np.add.at(total, back_to.reshape(places.shape), pushes[:, None, :])
            squares[0][unique] += (total ** 2).mean(axis=1)
            embedding[unique] -= 0.05 * total / np.sqrt(squares[0][unique])[:, None]
            embedding[corpus.buckets[0]] = 0
            for own, sums, slope in zip(filters, squares[1:], slopes):
                step(own, sums, slope, 0.02)
            step(model.weights, squares[-1], weight_slope, 0.05)
            model.bias -= 0.05 * bias_slope / BATCH


def _chance(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _logit(model: ToxicityModel, vectors: np.ndarray) -> float:
    pooled = np.concatenate([own.max(axis=0) for own in model.responses(vectors)])
    return float(np.maximum(pooled, 0) @ model.weights + model.bias)


def _thresholds(logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray,
                languages: np.ndarray) -> np.ndarray:
    """For each language the logit that divides its texts best, by F1; first for all together.

    ``texts`` says how many texts have each logit, and ``toxic`` how many of these are.
    """
    def best(chosen: np.ndarray, otherwise: float) -> float:
        own, truth, size = logits[chosen], toxic[chosen], texts[chosen]
        if min(truth.sum(), size.sum() - truth.sum()) < LEAST_OF_CLASS:
            return otherwise
        order = np.argsort(-own)
        hits = np.cumsum(truth[order])
        scores = 2 * hits / (np.cumsum(size[order]) + truth.sum())
        last = len(scores) - 1 - scores[::-1].argmax()
        below = own[order][last + 1] if last + 1 < len(own) else own[order][last] - 1
        return float((own[order][last] + below) / 2)

    general = best(np.ones(len(logits), bool), 0.0)
    return np.array([general, *(best(languages == i, general) for i in range(1, 5))])


class _Scorer:
    """Scores texts; remembers each word's part in every filter's response."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.matrix = np.concatenate([own[j] for own in model.filters for j in range(len(own))],
                                     axis=1)
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.parts = np.zeros((0, self.matrix.shape[1]), np.float32)
        self.codes = np.zeros(0, np.int8)
        self.numbers[b""]

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        if new:
            vectors = self.model.embedding[np.array([word_buckets(w) for w in new])].sum(axis=1)
            vectors[[not w for w in new]] = 0
            self.parts = np.concatenate([self.parts, vectors @ self.matrix])
            self.codes = np.concatenate([self.codes, [LANGUAGE_OF.get(w, 0) for w in new]]
                                        ).astype(np.int8)

    def scores(self, texts: list[bytes]) -> list[float]:
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget()
        pad = [b""] * max(WIDTHS)
        rows = []
        for text in texts:
            words = split_words(text) + pad
            rows.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self._learn()
        return [self._score(row) for row in rows]

    def _score(self, row: np.ndarray) -> float:
        best = None
        for at in range(0, len(row), 1 << 16):  # long texts in parts that overlap
            parts, pooled, column = self.parts[row[at:at + (1 << 16) + max(WIDTHS) - 1]], [], 0
            for width in WIDTHS:
                places = max(0, len(parts) - width + 1)
                total = np.zeros((places, FILTERS), np.float32)
                for j in range(width):
                    total += parts[j:j + places, column:column + FILTERS]
                    column += FILTERS
                pooled.append(total.max(axis=0, initial=-np.inf))
            pooled = np.concatenate(pooled)
            best = pooled if best is None else np.maximum(best, pooled)
        logit = float(np.maximum(best, 0) @ self.model.weights + self.model.bias)
        language = _language(np.bincount(self.codes[row], minlength=5))
        return float(_chance(logit - self.model.thresholds[language]))


def train_toxicity(docs: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> ToxicityModel:
    """Fit the network to ``docs`` (``doc_id``, ``text``) that ``labels`` marks as ``toxic``.

    All labelled documents are used; more than ``part_rows`` are trained on in
    parts. Rows without a label of 0 or 1 are left out; without any, every score
    is the same.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int"), F.xxhash64("doc_id").alias("_draw"))
    parts = -(-known.count() // part_rows)
    if parts > 1:  # many labels are not sent to every task
        known = known.hint("merge")
    found = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
             .join(known, F.col("doc_id") == F.col("_id")).select("_draw", "_id", "text", "toxic"))
    if parts > 1:
        return _fit_parts(materialize(found, "labelled-texts"), parts)
    return fit_network(*_in_order(found.toArrow()))


def _in_order(table) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels, in an order that doesn't depend on how they were read."""
    table = table.sort_by([("_draw", "ascending"), ("_id", "ascending")])
    return [text or b"" for text in table["text"].to_pylist()], np.array(table["toxic"].to_pylist(), float)


def _fit_parts(found: DataFrame, parts: int) -> ToxicityModel:
    """Fit the network to labelled texts in ``parts`` that train side by side.

    The first network knows how often all of them hold each bucket. A bucket's
    vector is averaged over the parts that changed it. A quarter of the texts is
    kept aside for the thresholds; of these, only counts by logit are collected.
    """
    import pyarrow as pa

    is_aside = F.pmod(F.xxhash64("_id", F.lit("aside")), F.lit(4)) == 0
    rest = found.filter(~is_aside)

    def corpora(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                texts, labels = batch.column("text").slice(at, 1024), batch.column("toxic").slice(at, 1024)
                yield _Corpus([text or b"" for text in texts.to_pylist()]), labels.to_numpy()

    def count(batches):
        held = np.zeros((2, BUCKETS))
        for corpus, labels in corpora(batches):
            held += corpus.held(labels, range(len(labels)))
        used = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, held[:, used])],
                                         ["bucket", "clean", "toxic"])

    counts = rest.select("text", "toxic").mapInArrow(count, "bucket long, clean double, toxic double").groupBy(
        "bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    held = np.zeros((2, BUCKETS))
    held[:, counts["bucket"].to_numpy()] = counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    share = rest.agg(F.avg("toxic")).first()[0]
    start = first_network(held, 0.5 if share is None else share, np.random.default_rng(SEED))
    columns = [f"d{i}" for i in range(DIMENSIONS)]

    def train(table):
        texts, labels = _in_order(table)
        model = deepcopy(start)
        refine(model, _Corpus(texts), labels, np.arange(len(texts)), np.random.default_rng(SEED))
        trained = model.parameters()
        changed = np.flatnonzero((trained != start.parameters()).any(axis=1))
        return pa.table([pa.array(changed), *(pa.array(c, pa.float64()) for c in trained[changed].T)],
                        names=["place", *columns])

    trained = rest.withColumn("part", F.pmod("_draw", F.lit(parts))).groupBy("part").applyInArrow(
        train, ", ".join(["place long", *(f"{c} double" for c in columns)])).groupBy("place").agg(
        *(F.avg(c).alias(c) for c in columns)).toArrow()
    rows = start.parameters()
    rows[trained["place"].to_numpy()] = np.stack([trained[c].to_numpy() for c in columns], axis=1)
    model = start.with_parameters(rows)

    def judge(batches):
        for corpus, labels in corpora(batches):
            steps = np.rint(corpus.logits(model, range(len(labels))) / LOGIT_STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(corpus.languages), pa.array(steps), pa.array(labels)],
                                             ["language", "step", "toxic"])

    aside = found.filter(is_aside).select("text", "toxic").mapInArrow(
        judge, "language long, step long, toxic int").groupBy("language", "step").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).toArrow()
    model.thresholds = _thresholds(aside["step"].to_numpy() * LOGIT_STEP, aside["toxic"].to_numpy(),
                                   aside["texts"].to_numpy(), aside["language"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, at least 0.5 where toxic) of every row of ``docs``.

    Whole texts are scored, and nothing but the text is looked at. A null text
    counts as empty. Repeated rows score alike; an empty table gives no rows.
    """
    def compute(batches: Iterator) -> Iterator:
        import pyarrow as pa

        scorer = _Scorer(model)  # goes with its words when the task ends
        for batch in batches:
            scores = []
            for at in range(0, batch.num_rows, 256):
                texts = batch.column(1).slice(at, 256).to_pylist()
                scores += scorer.scores([text or b"" for text in texts])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(compute, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below 0.5, with all their columns."""
    def keep(batches: Iterator) -> Iterator:
        import pyarrow as pa

        scorer = _Scorer(model)  # goes with its words when the task ends
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column("text").cast(pa.binary()).to_pylist()
                clean = [score < 0.5 for score in scorer.scores([text or b"" for text in texts])]
                yield part.filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)
