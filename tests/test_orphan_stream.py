"""Predictions without a raw row in time are reported once, as soon as their limit has passed."""

import datetime as dt

from streamward.plans import fraud
from streamward.streaming import orphans

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def minute(m):
    return T0 + dt.timedelta(minutes=m)


def test_reports_each_missing_row_once_and_not_only_at_the_end(spark, tmp_path):
    root = str(tmp_path)

    def deliver(predicted, archived):
        """Made-up rows: ids with the minute of their prediction, and of their arrival in the archive."""
        deliver_frames(spark.createDataFrame([(0, m, i, minute(m)) for i, m in predicted], orphans.PREDICTED),
                       spark.createDataFrame([(i, minute(m)) for i, m in archived], orphans.ARCHIVED))

    def deliver_frames(predicted, archived):
        predicted.write.mode("append").parquet(f"{root}/predictions")
        archived.write.mode("append").parquet(f"{root}/archive")
        fraud.run_orphan_stream(spark, f"{root}/predictions", f"{root}/archive", f"{root}/job")

    def reported():
        rows = spark.read.parquet(f"{root}/job/missing").select("transaction_id").collect()
        return sorted(r[0] for r in rows)

    deliver([("in time", 0), ("on the limit", 1), ("late", 2), ("never", 3)], [("in time", 5)])
    assert reported() == []
    deliver([("next", 30)], [("on the limit", 11), ("late", 13), ("next", 30), ("next", 30)])
    assert reported() == ["late", "never"]
    deliver([("last", 40)], [("never", 41)])
    assert reported() == ["late", "never"]
    deliver_frames(*orphans.closing_rows(spark.read.parquet(f"{root}/predictions"), spark.read.parquet(f"{root}/archive")))
    assert reported() == ["last", "late", "never"]
