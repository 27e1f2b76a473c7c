"""Misspellings and patterns looked up among the distinct words of a term index.

A store has far fewer distinct words than messages. Two tables, derived from the
vocabulary, tell which words can match before any text or posting is read:

* ``pieces`` -- each word's first letters with up to two of them left out. Two
  words within two edits of each other share such a piece, so a search for a
  misspelt word is an equality search.
* ``grams`` -- each word's runs of three characters, a space standing for either
  end. A word that fits a pattern has all the runs that the pattern spells out.

Candidates are then checked with the very predicates that scan texts
(:mod:`logloom.functions.predicates`), so both ways give the same messages.
"""

from __future__ import annotations

import re
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import predicates as P

MAX_EDITS = 2
# Edits beyond the first letters can't part two words' pieces, and a word of any
# length has at most 79 of them.
PREFIX_LETTERS = 12


def _without_one(words: Column) -> Column:
    """Every word of the list with each one of its letters left out."""
    return F.flatten(F.transform(words, lambda w: F.when(F.length(w) > 0, F.transform(
        F.sequence(F.lit(1), F.length(w)),
        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))
    )).otherwise(F.array().cast("array<string>"))))


def pieces_column(term: Column) -> Column:
    """The pieces of a word as a list."""
    lists = [F.array(F.substring(term, 1, PREFIX_LETTERS))]
    for _ in range(MAX_EDITS):
        lists.append(F.array_distinct(_without_one(lists[-1])))
    return F.array_distinct(F.concat(*lists))


def word_pieces(word: str, max_edits: int) -> list[str]:
    """The pieces of a search word with up to ``max_edits`` letters left out."""
    start = word[:PREFIX_LETTERS]
    return sorted({"".join(kept) for left_out in range(min(max_edits, len(start)) + 1)
                   for kept in combinations(start, len(start) - left_out)})


def grams_column(term: Column) -> Column:
    """The runs of three characters of a word as a list."""
    padded = F.concat(F.lit(" "), term, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(3))))


def literal_grams(runs: list[str]) -> list[str]:
    """The runs of three characters inside texts that a matching word must contain."""
    return sorted({run[i:i + 3] for run in runs for i in range(len(run) - 2)})


def wildcard_runs(pattern: str) -> list[str]:
    """The texts between the wildcards of a ``*`` / ``?`` pattern."""
    return re.split(r"[*?]", f" {pattern.lower()} ")


def regex_runs(pattern: str) -> list[str]:
    """Texts that every match of a regular expression contains, as far as they are plain.

    Alternatives, groups and unusual escapes give none; then all words are tried.
    """
    inner = re.sub(r"\\[dDwWsS]|\[[^\[\]\\&]*\]", ".", pattern)
    if re.search(r"[|()\[\]\\]", inner):
        return []
    # A letter that may be missing or repeated ends the run before it.
    return re.split(r".(?:[?*]|\{[^}]*\})[?+]?|[.^$+]", inner)


def write_vocabulary(terms: DataFrame, path: str, batch: str = "all") -> None:
    """Write ``pieces`` and ``grams`` of the postings' words under ``path``.

    A batch of postings replaces its own earlier words only. Both tables are
    sorted by what is looked up, with a bloom filter on it.
    """
    words = terms.select("field", "term").distinct()
    for name, column in (("piece", pieces_column), ("gram", grams_column)):
        (words.select("field", F.explode(column(F.col("term"))).alias(name), "term")
         .withColumn("batch", F.lit(batch)).hint("rebalance", "field", name)
         .sortWithinPartitions("field", "batch", name)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option(f"parquet.bloom.filter.enabled#{name}", "true")
         .partitionBy("field", "batch").parquet(f"{path}/{name}s"))


def _candidates(spark: SparkSession, path: str, field: str, name: str, keys: list[str]) -> DataFrame:
    """Words with all of ``keys`` in ``grams``, or any of them in ``pieces``."""
    entries = spark.read.parquet(f"{path}/{name}s").filter(F.col("field") == F.lit(field))
    if not keys:
        return entries.select("term").distinct()
    found = entries.filter(F.col(name).isin(keys))
    if name == "piece":
        return found.select("term").distinct()
    return found.groupBy("term").agg(F.count_distinct(name).alias("n")).filter(
        F.col("n") == len(keys)).select("term")


def fuzzy_terms(spark: SparkSession, path: str, field: str, word: str,
                max_edits: int | None = None) -> DataFrame:
    """``term``: the field's words within ``max_edits`` (0 to 2) edits of ``word``."""
    edits = P.default_max_edits(word.lower()) if max_edits is None else max_edits
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
    near = _candidates(spark, path, field, "piece", word_pieces(word.lower(), edits))
    return near.filter(P.fuzzy("term", word, edits, text=False))


def wildcard_terms(spark: SparkSession, path: str, field: str, pattern: str) -> DataFrame:
    """``term``: the field's words that fit a ``*`` / ``?`` pattern as a whole."""
    fitting = _candidates(spark, path, field, "gram", literal_grams(wildcard_runs(pattern)))
    return fitting.filter(P.wildcard("term", pattern))


def regex_terms(spark: SparkSession, path: str, field: str, pattern: str) -> DataFrame:
    """``term``: the field's words that a Java regular expression matches as a whole."""
    fitting = _candidates(spark, path, field, "gram", literal_grams(regex_runs(pattern)))
    return fitting.filter(P.regex("term", pattern, text=False))


def messages_with(postings: DataFrame, field: str, terms: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids of the messages whose ``field`` has any of ``terms``, from the postings alone."""
    return postings.filter(F.col("field") == F.lit(field)).join(terms, "term", "left_semi").select(
        id_col).distinct()
