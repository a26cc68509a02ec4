"""Review sentiment: keyword verdicts per aspect, training rows and reports.

The keyword labeller is two case-insensitive regular expressions evaluated in
the JVM: no Python UDF. A review's verdict is repeated for each aspect with one
``explode`` of a literal array, a narrow step with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamward.functions.ordering import top_n
from streamward.functions.timecols import floor_to
from streamward.schemas import (ASPECT_NAMES, ASPECTS, KEYWORD_MODEL_ID, NEGATIVE_KEYWORDS,
                                POSITIVE_KEYWORDS)

SENTIMENTS = ["positive", "negative", "neutral"]


def keyword_pattern(words: list[str]) -> str:
    """A Java regex matching any of ``words`` as a substring, ignoring Unicode case."""
    return "(?iu)(?:" + "|".join(r"\Q" + w + r"\E" for w in words) + ")"


def non_blank(text: Column) -> Column:
    """True for a text holding at least one character that is not Unicode white space."""
    return F.coalesce(text.rlike(r"(?U)\S"), F.lit(False))


def strip_text(text: Column) -> Column:
    """Leading and trailing Unicode white space removed."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def keyword_sentiment(text: Column, positive: list[str] | None = None,
                      negative: list[str] | None = None) -> Column:
    """struct<sentiment, confidence> from keyword presence.

    Positive only: positive 0.80; negative only: negative 0.80; both: neutral
    0.55; neither: neutral 0.50. Matching is by substring, also inside words,
    without normalising the text.
    """
    pos = text.rlike(keyword_pattern(positive or POSITIVE_KEYWORDS))
    neg = text.rlike(keyword_pattern(negative or NEGATIVE_KEYWORDS))
    sentiment = (F.when(pos & ~neg, F.lit("positive")).when(neg & ~pos, F.lit("negative"))
                  .otherwise(F.lit("neutral")))
    confidence = (F.when(pos & neg, F.lit(0.55)).when(pos | neg, F.lit(0.80))
                   .otherwise(F.lit(0.50))).cast("float")
    return F.struct(sentiment.alias("sentiment"), confidence.alias("confidence"))


def explode_aspects(df: DataFrame, text_col: str = "review",
                    aspects: list[str] | None = None) -> DataFrame:
    """One row per non-blank review and aspect, with an ``aspect`` column."""
    names = aspects or ASPECT_NAMES
    return (df.where(non_blank(F.col(text_col)))
              .withColumn("aspect", F.explode(F.array(*[F.lit(a) for a in names]))))


def keyword_verdicts(reviews: DataFrame, model_id: str = KEYWORD_MODEL_ID) -> DataFrame:
    """(review_no, sentiment, model_id) of each non-blank review: the verdict that all its aspects get."""
    return reviews.where(non_blank(F.col("review"))).select(
        "review_no", keyword_sentiment(F.col("review"))["sentiment"].alias("sentiment"), F.lit(model_id).alias("model_id"))


def keyword_results(reviews: DataFrame, model_id: str = KEYWORD_MODEL_ID,
                    processed_at: Column | None = None) -> DataFrame:
    """Result rows of the keyword labeller: review_no, review, aspect, sentiment,
    confidence, model_id, processed_at (other input columns are kept)."""
    verdict = keyword_sentiment(F.col("review"))
    rows = explode_aspects(reviews.withColumn("_v", verdict))
    return rows.select(
        *[c for c in reviews.columns],
        "aspect", F.col("_v.sentiment").alias("sentiment"),
        F.col("_v.confidence").alias("confidence"), F.lit(model_id).alias("model_id"),
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"))


RESULT_COLUMNS = ["review_no", "review", "aspect", "sentiment", "confidence", "model_id",
                  "processed_at"]


def label_of(value: Column) -> Column:
    """1 or 2 is positive, -1 negative, anything else (null included) neutral."""
    return (F.when(value.isin(1, 2), F.lit("positive")).when(value == -1, F.lit("negative"))
             .otherwise(F.lit("neutral")))


def training_labels(wide: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wide labelled reviews to (review_no, review, aspect, label) and ``keep``; absent columns are neutral."""
    have = set(wide.columns)
    entries = [F.struct(F.lit(aspect).alias("aspect"),
                        (F.col(col) if col in have else F.lit(None).cast("int")).alias("v"))
               for aspect, col in ASPECTS]
    long = wide.select("review_no", "review", *keep, F.inline(F.array(*entries)))
    return long.select("review_no", "review", "aspect", label_of(F.col("v")).alias("label"), *keep)


def sentiment_summary(results: DataFrame) -> DataFrame:
    counts = results.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    # At most three rows: a window over them costs nothing.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select("sentiment", "n", total.alias("total")).withColumn(
        "share", F.col("n") / F.col("total"))


def sentiment_per_minute(results: DataFrame, time_col: str = "sent_at") -> DataFrame:
    return (results.groupBy(floor_to(F.col(time_col), 60).alias("minute"), "sentiment")
                   .agg(F.count(F.lit(1)).alias("n")))


def sentiment_by_aspect(results: DataFrame) -> DataFrame:
    return results.groupBy("aspect", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def aspect_order(aspect: Column) -> Column:
    """Report order of an aspect (Price first, Others last)."""
    return F.array_position(F.array(*[F.lit(a) for a in ASPECT_NAMES]), aspect)


def latest_reviews(results: DataFrame, n: int = 2000, time_col: str = "sent_at") -> DataFrame:
    order = [F.col(time_col).desc(), F.col("review_no").desc(), aspect_order(F.col("aspect")).asc()]
    return top_n(results, n, order).select("rank", "review_no", "aspect", "sentiment", "confidence")


def review_messages(reviews: DataFrame) -> DataFrame:
    """One JSON message per review line: ``{"review": stripped text or null}``."""
    body = F.to_json(F.struct(strip_text(F.col("review")).alias("review")),
                     {"ignoreNullFields": "false"})
    return reviews.select("review_no", body.alias("value"))


def decode_review_messages(messages: DataFrame) -> DataFrame:
    parsed = F.from_json("value", "review string")
    return messages.select("review_no", parsed["review"].alias("review"))


def evaluate_classifier(df: DataFrame, label: str = "label", prediction: str = "sentiment",
                        model_col: str = "model_id") -> DataFrame:
    """Accuracy and macro F1 per model, rounded to 3 decimals.

    Macro F1 is the plain mean of ``2tp / (2tp + fp + fn)`` over the classes seen
    as a label or a prediction. Everything is computed from a confusion count
    table of at most (models x classes x classes) rows.
    """
    conf = df.groupBy(model_col, F.col(label).alias("l"), F.col(prediction).alias("p")) \
             .agg(F.count(F.lit(1)).alias("k"))
    totals = conf.groupBy(model_col).agg(
        F.sum("k").alias("n"), F.sum(F.when(F.col("l") == F.col("p"), F.col("k")).otherwise(0))
        .alias("correct"))
    classes = conf.select(model_col, F.explode(F.array("l", "p")).alias("c")).distinct()
    per_class = classes.join(conf, model_col).groupBy(model_col, "c").agg(
        F.sum(F.when((F.col("l") == F.col("c")) & (F.col("p") == F.col("c")), F.col("k"))
              .otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("p") == F.col("c")) & (F.col("l") != F.col("c")), F.col("k"))
              .otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("l") == F.col("c")) & (F.col("p") != F.col("c")), F.col("k"))
              .otherwise(0)).alias("fn"))
    f1 = per_class.select(model_col, (2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn")))
                          .alias("f1")).groupBy(model_col).agg(F.avg("f1").alias("f1_macro"))
    out = totals.join(f1, model_col)
    return out.select(model_col, F.col("n").cast("long").alias("n"),
                      F.round(F.col("correct") / F.col("n"), 3).alias("accuracy"),
                      F.round("f1_macro", 3).alias("f1_macro"))
