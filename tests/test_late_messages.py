"""Streams keep every message, whatever the order and however often it is delivered."""

import pytest
from pyspark.sql import functions as F

from streamward.plans import fraud


def deliver(messages, folder, parts):
    """Files with messages from all over the offset range; the first is delivered once more at the end."""
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(3))
    for i in parts:
        messages.where(part == i).coalesce(1).write.mode("append").parquet(folder)


def same(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_forwarded_alerts_continue_after_a_restart(spark, sf0001, tmp_path):
    messages, source = fraud.messages(spark, sf0001), str(tmp_path / "topic")
    for parts in ([0, 1], [2, 0]):
        deliver(messages, source, parts)
        found = fraud.forward_alerts(spark, sf0001, str(tmp_path / "job"), source)
    alerts = fraud.score_transactions(spark, sf0001).where("fraud_score > 0.8")
    assert alerts.count() > 0 and same(found.select("partition", "offset"), alerts.select("partition", "offset"))
