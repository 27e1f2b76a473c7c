"""The term index: one posting per (field, term, message) with positions.

Indexing is a job: deal the messages out by day, then make each message's
postings from its own row. Only message text (not the much larger postings)
crosses the network, and a common term never lands in one task. Searches then
become semi/anti joins on the postings instead of re-tokenizing the text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import analysis as A
from logloom.operators.text import field_values
from logloom.schema import TEXT_FIELDS
from logloom.sources.store import drop_partitions


def _positions_by_term(texts: Column) -> Column:
    """``term, positions`` of every distinct token of a list of texts, mostly just one.

    Tokens are sorted with their positions, so that each term's lie side by side.
    """
    def postings(tokens: Column) -> Column:
        starts = F.filter(F.transform(tokens, lambda t, i: F.when(
            (i == 0) | (F.get(tokens, i - 1)["term"] != t["term"]), i)), lambda i: i.isNotNull())
        # A list of one, so that the starts are found only once.
        return F.flatten(F.transform(F.array(starts), lambda own: F.transform(own, lambda at, i: F.struct(
            F.get(tokens, at)["term"].alias("term"),
            F.slice(tokens, at + 1, F.coalesce(F.get(own, i + 1), F.size(tokens)) - at)["pos"].alias("positions")))))

    tokens = F.flatten(F.transform(texts, lambda text: F.transform(
        A.text_tokens(text), lambda t, i: F.struct(t.alias("term"), i.alias("pos")))))
    return F.flatten(F.transform(F.array(F.sort_array(tokens)), postings))


def build_term_table(df: DataFrame, fields=TEXT_FIELDS, id_col: str = "id",
                     day_col: str = "day") -> DataFrame:
    """``field, term, <id_col>, day, positions``: one row per term occurring in
    a message field, with every 0-based position, ascending.

    The rows of a day come out together, in as many tasks as its texts need."""
    # Rows that share an id and a day count as one message.
    messages = df.groupBy(id_col, F.col(day_col).alias("day")).agg(
        *(F.collect_list(name).alias(name) for name in fields)).hint("rebalance", "day")
    return field_values(messages, fields, keep=(id_col, "day")).select(
        id_col, "day", "field", F.inline(_positions_by_term(F.col("value")))).select(
        "field", "term", id_col, "day", "positions")


INDEX_KEYS = (("day", "DATE"), ("field", "STRING"), ("batch", "STRING"))


def write_term_table(terms: DataFrame, path: str, batch: str = "all") -> None:
    """Write the postings of one batch of messages, replacing its earlier ones.

    Each day and field is sorted by term, with a bloom filter on it, so that a
    search for a few words reads few row groups. The postings stay in the tasks
    where :func:`build_term_table` makes them.
    """
    (terms.withColumn("batch", F.lit(batch))
     .sortWithinPartitions("day", "field", "batch", "term")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("parquet.bloom.filter.enabled#term", "true")
     .partitionBy(*(name for name, _ in INDEX_KEYS)).parquet(path))


def expire_terms(spark: SparkSession, path: str, first_day: dt.date) -> None:
    """Drop the postings of all days before ``first_day`` from the index at ``path``."""
    old = spark.read.parquet(path).filter(F.col("day") < F.lit(first_day)).select("day").distinct()
    drop_partitions(spark, path, [(row["day"],) for row in old.collect()], INDEX_KEYS)


def search_indexed(terms: DataFrame, field: str, words: str, operator: str = "any",
                   exclude: str | None = None, id_col: str = "id") -> DataFrame:
    """Ids of messages whose ``field`` has any / all of the words' tokens (and
    none of ``exclude``'s), answered from the postings alone.

    "all" counts the distinct matched terms per message; "exclude" is an anti
    join. Both are plain equi-joins and aggregates on the postings.
    """
    tokens = A.distinct_in_order(A.analyze_text(words))
    postings = terms.filter(F.col("field") == F.lit(field))
    if not tokens:
        return postings.select(id_col).limit(0)
    hits = postings.filter(F.col("term").isin(tokens))
    if operator == "any":
        ids = hits.select(id_col).distinct()
    else:
        ids = (hits.groupBy(id_col).agg(F.count_distinct("term").alias("n"))
               .filter(F.col("n") == len(tokens)).select(id_col))
    if exclude:
        bad = A.distinct_in_order(A.analyze_text(exclude))
        if bad:
            excluded = postings.filter(F.col("term").isin(bad)).select(id_col)
            ids = ids.join(excluded, id_col, "left_anti")
    return ids


def phrase_indexed(terms: DataFrame, field: str, words: str, id_col: str = "id") -> DataFrame:
    """Ids of messages whose ``field`` has the words' tokens at consecutive
    positions, in order, answered from the postings' positions.

    Only postings of the phrase's own terms are read; they are grouped per
    message into a small term -> positions map (at most one entry per
    phrase term), and a start position p matches when word i sits at p + i.
    """
    tokens = A.analyze_text(words)
    postings = terms.filter(F.col("field") == F.lit(field))
    if not tokens:
        return postings.select(id_col).limit(0)
    distinct = A.distinct_in_order(tokens)
    per_message = (postings.filter(F.col("term").isin(distinct))
                   .groupBy(id_col)
                   .agg(F.map_from_entries(F.collect_list(F.struct("term", "positions")))
                        .alias("where")))
    where = F.col("where")
    has_all = F.size(where) == len(distinct)

    def at_offset(p: Column) -> Column:
        cond = F.lit(True)
        for i, t in enumerate(tokens[1:], start=1):
            cond = cond & F.array_contains(where[F.lit(t)], p + F.lit(i))
        return cond

    starts = where[F.lit(tokens[0])]
    return per_message.filter(has_all & F.exists(starts, at_offset)).select(id_col)


def vocabulary_size(tokens: DataFrame, field_col: str = "field", tokens_col: str = "tokens",
                    rsd: float = 0.01) -> DataFrame:
    """``field, distinct_terms``: HyperLogLog++ estimate of distinct tokens
    per field (relative standard deviation ``rsd``), one partial sketch per
    task merged after a tiny shuffle."""
    return (tokens.select(field_col, F.explode(tokens_col).alias("term"))
            .groupBy(field_col)
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))
            .withColumnRenamed(field_col, "field"))
