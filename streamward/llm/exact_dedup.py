"""Exact duplicate removal against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is
grouped by digest, compared with the index by a sort-merge anti-join that needs
no shuffle of the index, and its new digests are appended. Everything runs as
DataFrame operations; only digests and ids are shuffled, never texts.

Texts are equal when they are identical after lower-casing A-Z. A null text
counts as empty. Of equal texts within a batch the row with the largest id
stays, unless an earlier batch brought the text: then that batch's row stays.
Rows that repeat an id together with its text share one verdict, and ``drop_duplicates`` keeps one
of them. Rows that share an id but not a text stay together. An empty table
gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.llm.texts import fold_ascii, keep_ids, whole_text, without_repeated_rows
from streamward.session import stage

#: What ``judge`` returns for a fresh index, stated for DuckDB over the table ``documents``.
EXACT_DUPLICATES_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


class DigestIndex:
    """Digests of all texts seen so far, in a table of the session's warehouse.

    ``buckets`` is fixed when the table is first written; choose it so that one
    bucket of the expected index fits a task.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int | None = None):
        self.spark, self.table = spark, table
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def rows(self) -> DataFrame:
        """(text_sha256, keep_id, group_size), one row per distinct text."""
        return self.spark.table(self.table)

    def _append(self, rows: DataFrame) -> None:
        (rows.repartition(self.buckets, "text_sha256").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.table))

    def missing(self, digests: DataFrame) -> DataFrame:
        """Rows for the digests of (doc_id, text_sha256) that the index lacks; creates the table if there is none."""
        new = digests.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        if not self.spark.catalog.tableExists(self.table):
            self._append(new.where(F.lit(False)))
        return new.join(self.rows().select("text_sha256").hint("merge"), "text_sha256", "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append the digests of (doc_id, text_sha256) that the index lacks.

        Adding the same batch twice changes nothing, so a failed job can be
        repeated.
        """
        self._append(self.missing(digests))


def judge(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Add the documents to the index and return one verdict per row.

    Columns: doc_id, keep_id (the row that stays), group_size (equal texts in the
    batch that brought the text), kept, text_sha256.
    """
    digests = stage(docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(fold_ascii(whole_text(docs[text_col])), 256).alias("text_sha256")), "digests")
    index.add(digests)
    # What the index has of this batch is stored first: Spark then splits the join where one text has many copies.
    known = stage(index.rows().join(digests.select("text_sha256").distinct(), "text_sha256", "left_semi"), "known")
    return digests.join(known, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index under a name of its own."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}")


def judge_once(docs: DataFrame) -> DataFrame:
    """``judge`` for documents that no later batch will be compared with: the index goes again."""
    index = new_index(docs.sparkSession)
    verdicts = judge(docs, index)
    index.spark.sql(f"DROP TABLE {index.table}")
    return verdicts


def drop_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents whose text appears for the first time, with all their columns."""
    docs = without_repeated_rows(docs)
    return keep_ids(docs, judge(docs, index).where("kept").select("doc_id"))
