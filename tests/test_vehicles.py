import base64

from pyspark.sql import functions as F

from streamward.operators import vehicles as V


def jpeg(labels: str | None, app0: bool = True) -> bytes:
    """A made-up JPEG-like image: start marker, optional APP0 and comment, scan, end."""
    out = b"\xff\xd8"
    if app0:
        body = b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
        out += b"\xff\xe0" + (len(body) + 2).to_bytes(2, "big") + body
    if labels is not None:
        text = labels.encode()
        out += b"\xff\xfe" + (len(text) + 2).to_bytes(2, "big") + text
    return out + b"\xff\xda\x00\x02\x12\x34\xff\xfe\x00\x05bus\xff\xd9"


def test_detector_reads_first_comment_before_scan():
    detect = V.comment_detector()
    assert detect(jpeg("car;person;bus;car")) == ["car", "person", "bus", "car"]
    assert detect(jpeg(None)) == []
    assert detect(jpeg("truck", app0=False)) == ["truck"]


def test_counts_and_faults(spark):
    good = base64.b64encode(jpeg("car;person;bus;car")).decode()
    rows = [("CAM_1", 1773298819.9, good), ("CAM_1", None, None), ("CAM_2", 1.0, "abc$"),
            ("CAM_2", 2.0, "YQ"), ("CAM_3", 3.0, base64.b64encode(b"GIF89a").decode()),
            ("CAM_3", 4.0, base64.b64encode(jpeg(None)).decode())]
    frames = spark.createDataFrame(
        [(0, i, None, c, t, "v.mp4", i, d) for i, (c, t, d) in enumerate(rows)],
        "partition int, offset bigint, msg_ts timestamp, camera_id string, timestamp double, "
        "video_name string, frame_id int, frame_data string")
    out = {r["offset"]: r for r in V.frame_counts(frames).collect()}
    assert (out[0]["count"], out[0]["vehicle_type"], out[0]["error"]) == (3, "car,bus,car", None)
    assert out[0]["frame_time"].timestamp() == 1773298819
    assert [out[i]["error"] for i in range(1, 6)] == ["missing", "not_base64", "not_base64",
                                                      "not_image", None]
    assert all(out[i]["count"] == 0 and out[i]["vehicle_type"] == "" for i in range(1, 6))
    assert out[1]["frame_time"] is None
    kinds = {(r["camera_id"], r["kind"]): r["frames"] for r in V.frame_errors(frames).collect()}
    assert kinds == {("CAM_1", "missing"): 1, ("CAM_2", "not_base64"): 2,
                     ("CAM_3", "not_image"): 1}


def test_class_reports_add_up_per_camera(spark, sf001):
    from streamward.plans import vehicles
    counts = vehicles.vehicle_counts(spark, sf001).persist()
    per_cam = {r["camera_id"]: r["s"] for r in
               counts.groupBy("camera_id").agg(F.sum("count").alias("s")).collect()}
    by_class = V.vehicles_by_camera_class(counts).groupBy("camera_id").agg(
        F.sum("vehicles").alias("s")).collect()
    assert {r["camera_id"]: r["s"] for r in by_class} == {k: v for k, v in per_cam.items() if v}
