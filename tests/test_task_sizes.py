"""Work is dealt out by its size: neither in hundreds of tiny tasks nor in a single one."""

import json

import pytest
from pyspark.sql import functions as F

from streamward.operators import sentiment_models as SM
from streamward.operators import vehicles as V
from streamward.plans import reviews


@pytest.fixture
def most_tasks(spark, request):
    """Tells how many tasks the largest stage had since the test began."""
    sc, group = spark.sparkContext, request.node.name
    sc.setJobGroup(group, group)

    def most() -> int:
        tracker = sc.statusTracker()
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
        return max(s.numTasks for s in stages if s)

    yield most
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_training_rows_of_one_file_are_dealt_out(spark, most_tasks):
    rows = spark.range(60).coalesce(1).select(
        F.when(F.col("id") % 2 == 0, "đẹp tuyệt").otherwise("tệ chậm").alias("review"), F.lit("Price").alias("aspect"),
        F.when(F.col("id") % 2 == 0, "positive").otherwise("negative").alias("label"))
    SM.fit_sentiment(rows, num_features=64, max_iter=2)
    assert most_tasks() >= 2


def test_verdicts_and_labels_meet_before_aspects_become_rows(spark, sf0001):
    plan = reviews.evaluate_classifier(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join Inner" in line and "review_no" in line)
    _, last = [i for i, line in enumerate(plan) if i > join and "Relation" in line][:2]
    assert not any("Generate" in line for line in plan[join:last])


def searched_once(df) -> bool:
    """Whether texts are searched for words and keywords only before their aspects become rows."""
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    aspects = next(i for i, line in enumerate(plan) if "Generate" in line)
    found = [i for i, line in enumerate(plan) if "regexp_extract_all" in line or "tuyệt" in line]
    return bool(found) and min(found) > aspects


def test_training_searches_a_text_once_for_all_aspects(spark, tmp_path):
    spark.createDataFrame([(1, "đẹp tuyệt", 1), (2, "tệ chậm", -1)], "review_no long, review string, price int") \
        .write.parquet(f"{tmp_path}/labelled_reviews.parquet")
    for rows in reviews.split_rows(spark, str(tmp_path)):
        assert searched_once(SM.training_frame(rows))


def test_scoring_searches_a_text_once_for_all_aspects(spark, tmp_path):
    rows = spark.createDataFrame([("đẹp tuyệt", "Price", "positive"), ("tệ chậm", "Price", "negative")], "review string, aspect string, label string")
    SM.fit_sentiment(rows, num_features=64, max_iter=2).write().save(f"{tmp_path}/model")
    registry = spark.sql("SELECT 'm' AS model_id, timestamp'2026-03-01' AS created_at, true AS is_active").withColumn("path", F.lit(f"{tmp_path}/model"))
    lines = spark.createDataFrame([(1, "đẹp tuyệt"), (2, " ")], "review_no long, review string")
    labelled = reviews.score_with_active_model(lines, registry)
    assert searched_once(labelled) and labelled.count() == 8


def test_frames_are_read_like_files(spark, tmp_path):
    for video in ("a.mp4", "b.mp4"):
        (tmp_path / "CAM_1" / video).mkdir(parents=True)
        for k in range(3):
            # Made-up image bytes.
            (tmp_path / "CAM_1" / video / f"frame_{k:06d}.jpg").write_bytes(b"\xff\xd8" + video.encode() + bytes([k]))
        (tmp_path / "CAM_1" / video / "notes.txt").write_text("no frame")
    folders = spark.createDataFrame([(f"{tmp_path}/CAM_1/{video}",) for video in ("a.mp4", "b.mp4", "b.mp4")], "folder string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jpg").load(str(tmp_path))
    got, want = ({(r.camera_id, r.video_name, r.frame_id, r.timestamp, json.loads(r.value)["frame_data"])
                  for r in V.frames_to_messages(images).collect()} for images in (V.read_frames(folders), files))
    assert len(got) == 6 and got == want
