"""From raw documents to tokenized training text, one stage after the other.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before kept. Its result is written as Parquet and read again as the next
stage's input, so a lost executor never repeats earlier stages. All stages but the
last return the columns of ``documents``. Empty tables pass through, null texts
count as empty, and extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.llm import bpe, decontaminate, exact_dedup, queries, simhash, toxicity
from streamward.session import stage
from streamward.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(model, docs["text"])["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE, queries.MAX_BITS)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids per document, and whether they decode to the same text."""
    ranks = queries.tokenizer_file(queries.RANK_FILE)
    both = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       bpe.encoded_and_decoded(ranks, docs["text"]).alias("t")).select("doc_id", "text", "t.*")
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                       (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip"))


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_exact_copies),
          ("near dedup", drop_near_copies), ("decontamination", drop_leaked),
          ("tokenization", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
