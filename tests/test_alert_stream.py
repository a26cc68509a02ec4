"""Notifications of the alert stream equal runs worked out by hand, however the samples are cut into micro-batches."""

import datetime as dt
import json

import pytest

from streamward.operators import alerts as A
from streamward.streaming import alerts as live

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def sample(metric, seconds, value, **labels):
    return metric, json.dumps(labels), at(seconds), float(value)


def example():
    """Made-up samples every 5 seconds until 00:08:00, in the order of their times."""
    rows = []
    for s in range(0, 481, 5):
        # a is down from 60 to 180 seconds, b for 45 seconds only; c stops reporting while it is down.
        rows.append(sample("up", s, 0 if 60 <= s < 180 else 1, instance="a"))
        rows.append(sample("up", s, 0 if 60 <= s < 105 else 1, instance="b"))
        if s <= 30:
            rows.append(sample("up", s, 0, instance="c"))
        # Errors grow by 50 every 5 seconds from 240 seconds on, with one reset of the counter.
        rows.append(sample("redis_errors_total", s, max(0, s - 235) * 10 - (1650 if s >= 400 else 0)))
        rows.append(sample("node_memory_MemTotal_bytes", s, 100, instance="a"))
        rows.append(sample("node_memory_MemAvailable_bytes", s, 5 if s >= 300 else 50, instance="a"))
    return rows + rows[-3:]


EXPECTED = {
    ("InstanceDown", "a", at(120), at(180)),
    # The last sample of c counts for five minutes: until 330 seconds, exclusively.
    ("InstanceDown", "c", at(60), at(330)),
    ("HighMemoryUsage", "a", at(420), None),
    # More than 5 errors a second first in the window that ends at 285 seconds.
    ("RedisErrorRate", None, at(345), None),
}


def notified(spark, root):
    rows = live.firing_runs(spark.read.parquet(f"{root}/notifications")).collect()
    found = [(r.alert, dict(map(tuple, r.labels)).get("instance"), r.started_at, r.resolved_at) for r in rows]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("size", [1000, 177])
def test_notifications_do_not_depend_on_batches_or_repeats(spark, tmp_path, size):
    rows, root = example(), str(tmp_path / "job")
    for number, start in enumerate(range(0, len(rows), size)):
        batch = spark.createDataFrame(rows[max(0, start - 4):start + size], live.SAMPLES)
        live.process_samples(batch, number, root)
        if number == 1:  # the same micro-batch again, as after a failure
            live.process_samples(batch, number, root)
    live.end_alert_stream(spark, root)
    live.end_alert_stream(spark, root)
    assert notified(spark, root) == EXPECTED


def test_late_samples_count_within_the_delay(spark, tmp_path):
    rows, root = [r for r in example() if r[0] == "up"], str(tmp_path / "job")
    late = [r for r in rows if r[2] == at(180)]
    first = [r for r in rows if r[2] <= at(200) and r not in late]
    for number, part in enumerate([first, late + [r for r in rows if r[2] > at(200)]]):
        live.process_samples(spark.createDataFrame(part, live.SAMPLES), number, root, delay=30)
    assert ("InstanceDown", "a", at(120), at(180)) in notified(spark, root)


def test_no_samples_raise_no_alert(spark):
    none = A.with_used_shares(spark.createDataFrame([], live.SAMPLES))
    assert A.alert_states(A.raised(none, A.rule_rates(none), A.sampled_spans(none))).count() == 0
