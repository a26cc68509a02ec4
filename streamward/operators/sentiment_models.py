"""Sentiment models: training, scoring and the model registry.

The model is an MLlib pipeline, so fitting, saving and scoring are distributed
Spark jobs. Features are the review's tokens crossed with the aspect, which
lets one model give different labels to the aspects of one review. The
registry and metrics tables are small (one row per trained model); decisions
over them are expressed as scalar subqueries, never as cross joins.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamward.operators.reviews import keyword_sentiment, non_blank

# Fixed class order of the model's label index.
CLASS_ORDER = ["negative", "neutral", "positive"]
#: Parts of the training rows for each core.
TASKS_PER_CORE = 2
#: Training rows are added up in blocks of this size; each block costs a pass over all coefficients.
BLOCK_MB = 16.0
#: The column that holds ``review_words``.
WORDS = "review_words"
CANDIDATE_PATTERN = r"^aspect_[0-9]{8}_[0-9]{6}$"


def held_out(review: Column, folds: int = 5, fold: int = 0) -> Column:
    """True for reviews whose text hash falls in the held-out fifth.

    The split depends on the text alone, so resent lines and all aspects of a
    review land on the same side.
    """
    return F.pmod(F.xxhash64(review), F.lit(folds)) == F.lit(fold)


def dealt_out(rows: DataFrame) -> DataFrame:
    """``rows`` in parts for all cores: few files would leave the work to few tasks."""
    return rows.repartition(TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism)


def review_words(review: Column) -> Column:
    """struct<grams, verdict>: what the model takes from a text, whatever the aspect.

    Grams are the Unicode words and single symbols (emoji, punctuation) of the
    lower-cased text, and their pairs; the verdict is the keyword labeller's.
    """
    words = F.regexp_extract_all(F.lower(review), F.lit(r"(?U)\w+|[^\w\s]"), 0)

    def with_pairs(words: Column) -> Column:
        pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                           F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                           lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(words, pairs)

    # Runs on an array of one, so that a text is searched for words once, not at each mention of them.
    grams = F.transform(F.array(words), with_pairs)[0]
    return F.struct(grams.alias("grams"), keyword_sentiment(review)["sentiment"].alias("verdict"))


def with_words(reviews: DataFrame) -> DataFrame:
    """``reviews`` with their words. Before aspects become rows, this searches each text once for all of them."""
    return reviews.withColumn(WORDS, review_words(F.col("review")))


def model_tokens(words: Column, aspect: Column) -> Column:
    """Grams crossed with the aspect, plain grams, and the verdict as a hint, alone and crossed with the aspect."""
    grams, verdict = words["grams"], words["verdict"]
    hints = F.array(F.concat(F.lit("aspect|"), aspect),
                    F.concat(F.lit("kw|"), verdict),
                    F.concat(F.lit("kw|"), aspect, F.lit("|"), verdict))
    return F.concat(F.transform(grams, lambda t: F.concat(aspect, F.lit("|"), t)), grams, hints)


def with_tokens(rows: DataFrame) -> DataFrame:
    """(review, aspect) rows with the model's tokens in place of the words, which are found here if they are missing."""
    found = rows if WORDS in rows.columns else with_words(rows)
    return found.withColumn("tokens", model_tokens(F.col(WORDS), F.col("aspect"))).drop(WORDS)


def training_frame(rows: DataFrame) -> DataFrame:
    return with_tokens(rows.where(non_blank(F.col("review"))))


def class_weights(rows: DataFrame, power: float = 0.5) -> dict[str, float]:
    """Per-class weights ``(total / (classes * count)) ** power`` (three rows reach the driver).

    Labels are mostly neutral; a partial rebalancing raises macro F1 without
    giving up much accuracy.
    """
    counts = {r["label"]: r["n"] for r in
              rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    return {k: (total / (len(counts) * v)) ** power for k, v in counts.items()}


def fit_sentiment(rows: DataFrame, num_features: int = 1 << 16, reg: float = 0.01,
                  max_iter: int = 100, balance: float = 0.5) -> PipelineModel:
    """Fit a three-class model on (review, aspect, label) rows with a non-blank review.

    Every iteration reads all rows. Rows that come with their words stay in the parts they are in; others are dealt out.
    """
    needed = rows.select("review", "aspect", "label", *[c for c in rows.columns if c == WORDS])
    frame = training_frame(needed if WORDS in rows.columns else dealt_out(needed))
    weights = class_weights(training_frame(rows), balance)
    wmap = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(v))])
    frame = frame.withColumn("_w", F.coalesce(wmap[F.col("label")], F.lit(1.0)))
    indexer = StringIndexerModel.from_labels(CLASS_ORDER, inputCol="label", outputCol="y",
                                             handleInvalid="error")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="_w",
                            family="multinomial", regParam=reg, maxIter=max_iter, maxBlockSizeInMB=BLOCK_MB)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=CLASS_ORDER)
    return Pipeline(stages=[indexer, tf, lr, back]).fit(frame)


def apply_sentiment(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Label (review, aspect) rows: adds sentiment and confidence (probability of the label)."""
    keep_label = "label" in rows.columns
    src = rows.withColumnRenamed("label", "_true_label") if keep_label else rows
    # The label indexer stage needs a label column; any class name serves at inference.
    scored = model.transform(with_tokens(src).withColumn("label", F.lit(CLASS_ORDER[0])))
    probs = vector_to_array(F.col("probability"))
    out = scored.withColumn("sentiment", F.col("predicted")).withColumn(
        "confidence", F.array_max(probs))
    out = out.drop("tokens", "features", "rawPrediction", "probability", "prediction",
                   "predicted", "y", "label")
    return out.withColumnRenamed("_true_label", "label") if keep_label else out


def candidate_id(now: _dt.datetime | None = None) -> str:
    """``aspect_YYYYMMDD_HHMMSS`` of a UTC training time."""
    t = now or _dt.datetime.now(_dt.timezone.utc)
    return "aspect_" + t.strftime("%Y%m%d_%H%M%S")


# --------------------------------------------------------------------------
# Registry


def active_model(registry: DataFrame) -> DataFrame:
    """The active model with the newest created_at (ties: larger id); no row if none."""
    return (registry.where(F.col("is_active"))
                    .orderBy(F.col("created_at").desc(), F.col("model_id").desc())
                    .limit(1).select("model_id", "path", "created_at"))


def latest_candidate(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    """The evaluated candidate with the largest timestamped name; no row if none."""
    evaluated = metrics.select("model_id").distinct()
    cands = registry.where(F.col("model_id").rlike(CANDIDATE_PATTERN)).join(
        evaluated, "model_id", "left_semi")
    return cands.orderBy(F.col("model_id").desc()).limit(1).select("model_id", "path",
                                                                  "created_at")


def model_f1(metrics: DataFrame) -> DataFrame:
    """f1_macro of each model's newest metrics row (null read as 0.0)."""
    return metrics.groupBy("model_id").agg(
        F.coalesce(F.max_by("f1_macro", "created_at"), F.lit(0.0)).alias("f1"))


def promote_model(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    """Registry rows with is_active after promotion.

    The candidate becomes the only active row when its F1 is strictly above
    the active model's; otherwise the active model stays the only active row.
    With no candidate the registry is unchanged.
    """
    f1 = model_f1(metrics)
    cand = latest_candidate(registry, metrics).select("model_id")
    act = active_model(registry).select("model_id")
    cand_id = cand.scalar()
    act_id = act.scalar()
    cand_f1 = f1.join(cand, "model_id").select("f1").scalar()
    act_f1 = f1.join(act, "model_id").select("f1").scalar()
    has_cand = F.coalesce(cand_id.isNotNull(), F.lit(False))
    better = F.coalesce(cand_f1, F.lit(0.0)) > F.coalesce(act_f1, F.lit(0.0))
    winner = F.when(better, cand_id).otherwise(act_id)
    new_active = F.when(has_cand, F.coalesce(F.col("model_id") == winner, F.lit(False))) \
                  .otherwise(F.col("is_active"))
    return registry.select("model_id", "path", "created_at", new_active.alias("is_active"))


def registry_with_metrics(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    m = metrics.select("model_id", F.col("created_at").alias("evaluated_at"), "accuracy",
                       "f1_macro")
    j = registry.join(m, "model_id", "left")
    return j.select("model_id", "path", "created_at", "is_active", "evaluated_at",
                    F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
                    F.coalesce("f1_macro", F.lit(0.0)).alias("f1_macro")) \
            .orderBy(F.col("created_at").desc(), F.col("evaluated_at").desc())

