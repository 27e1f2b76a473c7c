"""Mixing sources to target weights.

Sources share the words of the mix by weight. Their shares are dealt out in
blocks of equal size by highest quotients (Sainte-Laguë): first to sources,
then within each source to its shards. Each shard takes its blocks from its
documents in seeded order, a second time round once all are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import materialize

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
SEED = 20240301


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_words(sources: DataFrame, weights=WEIGHTS, mix_share: float = MIX_SHARE) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources take ``weights`` in turn by code point order, null last. A target
    stops at ``MAX_REPEATS`` times its source's size; what it leaves goes to
    the others by weight. That level is found in one pass over the sources in
    the order in which they reach their limit.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (place % len(weights) + 1).cast("int"))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * mix_share
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    return (sources
            .withColumn("place", place).withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * float(MAX_REPEATS))
            .withColumn("level", level)
            # The first source that the level leaves below its limit sets it for all after it.
            .withColumn("level", F.min(F.when(
                F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
                    F.col("limit") / F.col("weight"), F.col("place"), F.col("level"))))
                .over(everything)["level"])
            .withColumn("target", F.when(F.col("source_size") == 0, F.lit(0.0)).otherwise(
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))))
            .drop("place", "weight", "limit", "level"))


def deal_blocks(shares: DataFrame, group: list[str], order: list[str], entitled: str,
                blocks: Column, quota: str) -> DataFrame:
    """Deal ``blocks`` (one number per ``group``) to its rows by highest quotients.

    A row with ``n`` blocks bids ``entitled / (2n + 1)`` for the next. The
    final number is within ``share * rows / blocks + 1`` of a row's exact
    share, so only the bids around it are listed; all lower ones have won.
    """
    own = Window.partitionBy(*group)
    exact = F.when(F.col("_entitled") > 0, F.col(entitled) / F.col("_entitled") * F.col("_blocks")
                   ).otherwise(F.lit(0.0))
    slack = F.ceil(F.col("_exact") * F.col("_rows") / F.greatest("_blocks", F.lit(1))) + 1
    ranked = own.orderBy(F.desc("_bid"), *order, "_n")
    listed = (shares.withColumn("_blocks", blocks.cast("long"))
              .withColumn("_rows", F.count(F.lit(1)).over(own))
              .withColumn("_entitled", F.sum(entitled).over(own))
              .withColumn("_exact", exact)
              .withColumn("_base", F.greatest(F.floor("_exact") - slack, F.lit(0)))
              .withColumn("_left", F.col("_blocks") - F.sum("_base").over(own))
              .withColumn("_n", F.explode(F.sequence("_base", F.ceil("_exact") + slack)))
              .withColumn("_bid", F.col(entitled) / (2 * F.col("_n") + 1))
              .withColumn("_won", F.row_number().over(ranked) <= F.col("_left")))
    kept = [c for c in shares.columns if c not in group + order]
    return listed.groupBy(*group, *order).agg(
        *(F.first(c).alias(c) for c in kept),
        (F.first("_base") + F.sum(F.when(F.col("_won") & (F.col(entitled) > 0), 1).otherwise(0)))
        .alias(quota))


def mix_sources(docs: DataFrame, weights=WEIGHTS, mix_share: float = MIX_SHARE,
                block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How many words the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of
    the source) and ``taken``, which is at most ``MAX_REPEATS`` times ``size``.
    A null text has no words and is taken 0 times; null is a source of its own,
    apart from the empty one. Repeated rows count each on their own. The same
    rows give the same mix whatever their order. An empty table gives no rows.

    A source of n documents has about the square root of n shards, so neither
    a shard nor the list of a source's shards grows large.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("text").alias("_text")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("_documents"))
    sources = target_words(sources, weights, mix_share).withColumn("_all", F.lit(0))
    total = F.sum("target").over(Window.partitionBy("_all"))
    sources = deal_blocks(sources, ["_all"], ["source"], "target",
                          F.round(total / block_words), "source_blocks").drop("_all")
    sources = materialize(sources, "mix-sources")

    draw = F.xxhash64(F.lit(seed), "doc_id", "_text")
    same_source = sized["source"].eqNullSafe(F.col("s.source"))
    placed = (sized.join(sources.alias("s"), same_source)
              .select(sized["*"], "source_size", "target", "source_blocks",
                      F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "_text"),
                             F.ceil(F.sqrt("_documents"))).alias("_shard"), draw.alias("_draw")))
    shards = placed.groupBy("source", "_shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    quotas = deal_blocks(shards, ["source"], ["_shard"], "shard_size", F.col("source_blocks"),
                         "quota").select(F.col("source").alias("_source"),
                                         F.col("_shard").alias("_quota_shard"), "quota",
                                         "shard_size")
    shard = Window.partitionBy("source", "_shard")
    before = F.sum("size").over(shard.orderBy("_draw", "doc_id", "_text")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
                                ) - F.col("size")
    lined = placed.withColumn("_before", before)
    joined = lined.join(quotas, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("_shard") == F.col("_quota_shard")))
    words = F.col("quota") * block_words
    taken = sum((F.greatest(F.lit(0), F.least(
        F.col("size"), words - F.col("_before") - turn * F.col("shard_size")))
        for turn in range(MAX_REPEATS)), F.lit(0))
    return joined.select("doc_id", "source", "size", "source_size", "target",
                         taken.cast("long").alias("taken"))


def draw_mix(docs: DataFrame, weights=WEIGHTS, mix_share: float = MIX_SHARE,
             seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, with all their columns.

    A row comes as often as the words that the mix takes of it hold its size.
    What is left over becomes one more whole copy with that probability, by a
    seeded draw, so that no text is cut. A row without words is never taken.
    """
    key = F.xxhash64("doc_id", "text")
    mix = mix_sources(docs.select(key.alias("doc_id"), "text", "source"), weights, mix_share,
                      seed=seed)
    draw = F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + draw)
    taken = mix.filter("taken > 0").groupBy(F.col("doc_id").alias("_key")).agg(
        F.max(copies).cast("int").alias("_copies")).filter("_copies > 0")
    turns = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_turn")
    return docs.join(taken, key == F.col("_key")).select(
        *(docs[name] for name in docs.columns), turns).drop("_turn")
