"""The corpus operators applied to stored tables, each with its production settings.

Every job takes the session and the folder of the tables ``documents``,
``labels``, ``benchmark`` and ``pages``. Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.llm import (bpe, decontaminate, exact_dedup, language_id, licenses, line_dedup, ranked_search,
                            simhash, substring_dedup, toxicity)
from streamward.llm import periodic_runs as periodic
from streamward.llm import token_counts as tokens
from streamward.sources.tables import read_table

RANK_FILE, DEFINITION_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: Documents with more tokens do not fit one training context.
MAX_TOKENS = 512
#: Words per shingle, and bits in which fingerprints of near copies may differ.
SHINGLE, MAX_BITS = 3, 2


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file, read once where the job starts and sent along with its tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE, MAX_BITS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_dedup.judge_once(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with its values changed."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    judged = docs.select("doc_id", toxicity.toxicity(model, docs["text"]).alias("t"))
    return judged.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "t.score",
                         (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                         "t.worst_start", "t.worst_end")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of each document's ids and of the text decoded from them."""
    docs, ranks = read_table(spark, data_dir, "documents"), tokenizer_file(RANK_FILE)
    both = docs.select("doc_id", bpe.encoded_and_decoded(ranks, docs["text"]).alias("t")).select("doc_id", "t.*")
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          tokens.token_count(tokenizer_file(DEFINITION_FILE), docs["text"]).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages whose lines or sentences occur earlier in the corpus."""
    return line_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs earlier in the corpus in passages of 100 bytes or more."""
    left = substring_dedup.drop_repeated_substrings(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: how many, the longest, and digests of all runs and of the text without repeats.

    Of runs equally long, the one that starts first is shown; its columns are null where there is none.
    """
    found = docs.select("doc_id", periodic.periodic_runs(docs["text"]).alias("r")).select("doc_id", "r.*")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the languages noted outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = language_id.fit(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), language_id.language(models, docs["text"]).alias("t"))
    return told.select("doc_id", "held_out", F.col("t.lang").alias("lang_pred"), "t.score", "t.accepted", "t.bits_per_letter")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
