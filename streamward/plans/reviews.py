"""Ready-made review jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``labelled_reviews``, ``model_registry`` and
``model_metrics``. Stream jobs read the review table as a file stream; reports
take the same rows in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.operators import reviews as RV
from streamward.operators.retrain import ActiveModel
from streamward.operators.retrain import retrain_cycle as run_retrain
from streamward.operators import sentiment_models as SM
from streamward.session import use_utc, work_folder
from streamward.sources.csvio import read_csv, write_csv
from streamward.sources.tables import read_table, table_path
from streamward.streaming import live
from streamward.streaming.common import read_file_stream, run_available
from streamward.streaming.reviews import start_review_stream


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "labelled_reviews")


def keyword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review stream's result rows, computed in batch, with sent_at kept."""
    return RV.keyword_results(labelled(spark, data_dir).select("review_no", "review", "sent_at"))


# --------------------------------------------------------------------------
# Stream jobs


def review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the review stream over the stored review lines; return the results table."""
    src = labelled(spark, data_dir)
    root = work_folder(spark, "review-stream")
    stream = read_file_stream(spark, table_path(data_dir, "labelled_reviews"), src.schema)
    q = start_review_stream(stream, f"{root}/results", f"{root}/progress", f"{root}/checkpoint")
    run_available(q)
    return spark.read.parquet(f"{root}/results").select(*RV.RESULT_COLUMNS)


def live_sentiment_per_minute(spark: SparkSession, data_dir: str, delay: str = "10 minutes"
                              ) -> DataFrame:
    src = labelled(spark, data_dir)
    root = work_folder(spark, "live-sentiment")
    stream = read_file_stream(spark, table_path(data_dir, "labelled_reviews"), src.schema)
    rows = RV.keyword_results(stream.select("review_no", "review", "sent_at"))
    agg = live.windowed_counts(rows, "sent_at", delay, "1 minute", ["sentiment"],
                               [F.count(F.lit(1)).alias("n")])
    run_available(live.start_updates(agg, f"{root}/updates", f"{root}/checkpoint"))
    cur = live.current_values(spark, f"{root}/updates", ["sentiment"])
    return cur.select(F.col("window_start").alias("minute"), "sentiment", "n")


# --------------------------------------------------------------------------
# Reports over the result rows


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.training_labels(labelled(spark, data_dir))


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.sentiment_summary(keyword_rows(spark, data_dir))


def sentiment_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.sentiment_per_minute(keyword_rows(spark, data_dir))


def sentiment_by_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.sentiment_by_aspect(keyword_rows(spark, data_dir))


def latest_reviews(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    return RV.latest_reviews(keyword_rows(spark, data_dir), n)


def publish_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per review line as text; return the decoded messages.

    Each line of the text files is a message: its key, a tab and its value.
    """
    folder = work_folder(spark, "published-reviews")
    msgs = RV.review_messages(labelled(spark, data_dir))
    msgs.repartitionByRange("review_no").sortWithinPartitions("review_no") \
        .select(F.concat_ws("\t", "review_no", "value")).write.text(folder)
    line = F.split("value", "\t", 2)
    sent = spark.read.text(folder).select(line[0].cast("long").alias("review_no"), line[1].alias("value"))
    return RV.decode_review_messages(sent).orderBy("review_no")


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long training rows as CSV with a header; return them read back."""
    folder = work_folder(spark, "training-csv")
    write_csv(training_labels(spark, data_dir).select("review", "aspect", "label"), folder)
    return read_csv(spark, folder).select("review", "aspect", "label")


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 of the keyword labeller against the file's labels.

    Verdicts and labels meet as one row per review, and its aspects become rows after that.
    """
    wide = labelled(spark, data_dir)
    judged = wide.join(RV.keyword_verdicts(wide), "review_no")
    return RV.evaluate_classifier(RV.training_labels(judged, keep=("sentiment", "model_id")))


# --------------------------------------------------------------------------
# Model lifecycle


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_metrics")


def active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.active_model(registry(spark, data_dir))


def latest_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.latest_candidate(registry(spark, data_dir), metrics(spark, data_dir))


def registry_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.registry_with_metrics(registry(spark, data_dir), metrics(spark, data_dir))


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest evaluated candidate if it beats the active model; store the registry."""
    reg = registry(spark, data_dir)
    met = metrics(spark, data_dir)
    new = SM.promote_model(reg, met)
    folder = work_folder(spark, "registry")
    new.write.parquet(f"{folder}/registry")
    stored = spark.read.parquet(f"{folder}/registry")
    stored.where("is_active").select("model_id").join(SM.model_f1(met), "model_id", "left").fillna(0.0) \
        .write.parquet(f"{folder}/active")
    return stored


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training rows with a non-blank review and its words, split into (training side, held-out side)."""
    reviews = SM.with_words(SM.dealt_out(labelled(spark, data_dir)))
    rows = RV.training_labels(reviews, keep=(SM.WORDS,)).where(RV.non_blank(F.col("review")))
    test = SM.held_out(F.col("review"))
    return rows.where(~test), rows.where(test)


def train_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training side, save as a timestamped candidate, label the held-out rows."""
    train, test = split_rows(spark, data_dir)
    model = SM.fit_sentiment(train)
    path = f"{work_folder(spark, 'models')}/{SM.candidate_id()}"
    model.write().save(path)
    loaded = SM.PipelineModel.load(path)
    return SM.apply_sentiment(loaded, test).select(
        "review_no", "aspect", "sentiment", F.col("confidence").cast("double").alias("confidence"))


def retrain_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = run_retrain(spark, labelled(spark, data_dir), registry(spark, data_dir),
                 metrics(spark, data_dir), work_folder(spark, "retrain"))
    return out


def score_with_active_model(reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Label every non-blank review line and aspect with the active model of the registry."""
    return ActiveModel().label(SM.dealt_out(reviews.select("review_no", "review")), registry).select(
        "review_no", "aspect", "sentiment", "confidence", "model_id")


def label_reviews_live(stream: DataFrame, registry: str, root: str):
    """Label a stream of reviews under ``root``, each micro-batch with the model active at the time.

    ``registry`` is the folder of the registry's table; the stream keeps running until it is stopped.
    """
    spark, active = stream.sparkSession, ActiveModel()
    return start_review_stream(stream, f"{root}/results", f"{root}/progress", f"{root}/checkpoint", available_now=False,
                               label=lambda batch: active.label(batch.select("review_no", "review"), spark.read.parquet(registry)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above whose result SQL can state directly.

_ASPECT_ROWS = " UNION ALL ".join(
    f"SELECT review_no, review, sent_at, '{a}' AS aspect, {c} AS v FROM labelled_reviews"
    for a, c in [("Price", "price"), ("Shipping", "shipping"), ("Outlook", "outlook"),
                 ("Quality", "quality"), ("Size", "size"), ("Shop_Service", "shop_service"),
                 ("General", "general"), ("Others", "others")])

TRAINING_LABELS_SQL = f"""
SELECT review_no, review, aspect,
       CASE WHEN v IN (1, 2) THEN 'positive' WHEN v = -1 THEN 'negative' ELSE 'neutral' END
         AS label
FROM ({_ASPECT_ROWS})
"""

# Keyword verdict rows: non-blank reviews (any character outside Unicode white
# space) times the eight aspects.
_KEYWORD_ROWS = f"""
WITH v AS (
  SELECT review_no, review, sent_at,
         regexp_matches(review, '(tốt|đẹp|ổn|oke|ok|tuyệt|hài lòng|nhanh|nhiệt tình|đúng mô tả)', 'i')
           AS pos,
         regexp_matches(review, '(tệ|chậm|mùi|không|kém|sơ sài|thất vọng|không như mong)', 'i')
           AS neg
  FROM labelled_reviews
  WHERE review IS NOT NULL AND regexp_matches(review, '[^\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]')
),
rows AS (
  SELECT v.review_no, v.review, v.sent_at, a.aspect,
         CASE WHEN pos AND NOT neg THEN 'positive' WHEN neg AND NOT pos THEN 'negative'
              ELSE 'neutral' END AS sentiment
  FROM v, (VALUES ('Price'), ('Shipping'), ('Outlook'), ('Quality'), ('Size'),
                  ('Shop_Service'), ('General'), ('Others')) a(aspect)
)
"""

SENTIMENT_BY_ASPECT_SQL = _KEYWORD_ROWS + """
SELECT aspect, sentiment, count(*) AS n FROM rows GROUP BY aspect, sentiment
"""

SENTIMENT_SUMMARY_SQL = _KEYWORD_ROWS + """
SELECT sentiment, count(*) AS n, (SELECT count(*) FROM rows) AS total,
       count(*) / (SELECT count(*) FROM rows) AS share
FROM rows GROUP BY sentiment
"""

SENTIMENT_PER_MINUTE_SQL = _KEYWORD_ROWS + """
SELECT date_trunc('minute', sent_at) AS minute, sentiment, count(*) AS n
FROM rows GROUP BY 1, 2
"""

ACTIVE_MODEL_SQL = """
SELECT model_id, path, created_at FROM model_registry WHERE is_active
ORDER BY created_at DESC, model_id DESC LIMIT 1
"""

LATEST_CANDIDATE_SQL = """
SELECT model_id, path, created_at FROM model_registry
WHERE regexp_full_match(model_id, 'aspect_[0-9]{8}_[0-9]{6}')
  AND model_id IN (SELECT model_id FROM model_metrics)
ORDER BY model_id DESC LIMIT 1
"""

REGISTRY_WITH_METRICS_SQL = """
SELECT r.model_id, r.path, r.created_at, r.is_active, m.created_at AS evaluated_at,
       coalesce(m.accuracy, 0.0) AS accuracy, coalesce(m.f1_macro, 0.0) AS f1_macro
FROM model_registry r LEFT JOIN model_metrics m ON r.model_id = m.model_id
"""

REFERENCE_SQL = {
    "training_labels": TRAINING_LABELS_SQL,
    "sentiment_by_aspect": SENTIMENT_BY_ASPECT_SQL,
    "sentiment_summary": SENTIMENT_SUMMARY_SQL,
    "sentiment_per_minute": SENTIMENT_PER_MINUTE_SQL,
    "active_model": ACTIVE_MODEL_SQL,
    "latest_candidate": LATEST_CANDIDATE_SQL,
    "registry_with_metrics": REGISTRY_WITH_METRICS_SQL,
}
