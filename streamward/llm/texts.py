"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamward.session import stage


def whole_text(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def keep_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in the one-column table ``ids``; null matches null."""
    wanted = ids.toDF("wanted_id")
    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["wanted_id"]), "left_semi")


def without_repeated_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without rows that repeat both the id and the text of another row."""
    several = stage(docs.groupBy(F.col(id_col).alias("wanted_id")).count().where("count > 1").select("wanted_id"), "repeated-ids")
    if several.isEmpty():
        return docs
    repeated = docs[id_col].eqNullSafe(several["wanted_id"])
    return docs.join(several, repeated, "left_anti").union(
        docs.join(several, repeated, "left_semi").dropDuplicates([id_col, text_col]))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
