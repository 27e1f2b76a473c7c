"""The operators applied to the tables in a folder, one function per job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.code_search import nearest_codes, sign_code
from logloom.llm.decontamination import find_passages
from logloom.llm.language_model import score_texts
from logloom.llm.license_scan import scan_licenses
from logloom.llm.mixing import mix_sources
from logloom.llm.packing import pack_documents
from logloom.llm.repeated_runs import periodic_runs
from logloom.llm.simhash import simhash_groups
from logloom.llm.toxicity import score_toxicity, train_toxicity
from logloom.llm.url_filter import judge_urls, labelled_urls, train_url_classifier
from logloom.llm.vector_codes import compress_vectors
from logloom.llm.vector_copies import vector_groups
from logloom.session import materialize
from logloom.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def id_remainder(folds: int) -> Column:
    """The remainder by which documents are kept from training: crc32 of the id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_path() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences of at most 2,048 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    classifier = train_url_classifier(labelled_urls(spark))
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, classifier)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(id_remainder(5) != 0)
    scores = score_toxicity(docs, train_toxicity(docs, labels))
    return scores.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to near ones and its group."""
    return vector_groups(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings nearest in sign bits to each whose id is divisible by 100."""
    codes = read_table(spark, data_dir, "embeddings").filter("embedding is not null").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.filter(F.col("id") % 100 == 0))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of fixed phrases."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.col("phrases")
    fixed = F.array_sort(F.array_distinct(phrases["label"]))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["position"]).alias("first_word"),
        F.array_max(phrases["position"]).alias("last_word"),
        F.array_join(fixed, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(fixed, F.col("notices"))), ",").alias("labels"),
        "score")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learnt from nine tenths of the documents."""
    scores = score_texts(read_table(spark, data_dir, "documents"), id_remainder(10) != 0)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def summed_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: how many, the longest, and digests of all and of what is left."""
    found = periodic_runs(docs)
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                           .when(a["start"] != b["start"], a["start"] - b["start"])
                           .otherwise(a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("top", F.get(longest, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, its label's total error, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = materialize(coded, "coded-vectors")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, coded["label"].eqNullSafe(totals["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
