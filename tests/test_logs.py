"""Parsing of made-up container log lines."""

import datetime as dt

import pytest

from streamward.operators import logs

READ = dt.datetime(2026, 3, 1, 12)
RECORD = '{"text": "x", "record": {"time": {"repr": "%s"}, "level": {"name": "ERROR"}, "message": "đã xong"}}'


@pytest.mark.parametrize("line, ts, level, message", [
    (RECORD % "2026-03-01 05:00:00.25+07:00", dt.datetime(2026, 2, 28, 22, 0, 0, 250_000), "ERROR", "đã xong"),
    (RECORD % "yesterday", READ, "ERROR", "đã xong"),
    (RECORD % "2026-03-01 05:00:00.25+07:00" + " and more", READ, None, None),
    ("{'record': {'message': 'quoted otherwise'}}", READ, None, None),
    ('{"record": {"message": "no level"}}', READ, None, "no level"),
    ('{"record": {"message": "cut o', READ, None, None), ("plain text", READ, None, None), (None, READ, None, None)])
def test_log_lines(spark, line, ts, level, message):
    rows = spark.createDataFrame([("/stack-txn-consumer-1", READ, line), ("/other-1", READ, line)],
                                 "container string, read_at timestamp, line string")
    got = logs.parse_logs(rows, include="/stack-txn-.*").collect()
    assert [tuple(r) for r in got] == [("stack-txn-consumer-1", "txn-logs", "txn", ts, level, message, line)]


def test_levels_per_minute(spark):
    rows = [("a", dt.datetime(2026, 3, 1, 0, 0, s), level) for s, level in ((1, "INFO"), (59, "INFO"), (2, None))]
    rows.append(("a", dt.datetime(2026, 3, 1, 0, 1), "INFO"))
    got = logs.levels_per_minute(spark.createDataFrame(rows, "container string, ts timestamp, level string")).collect()
    minute = lambda m: dt.datetime(2026, 3, 1, 0, m)
    assert {tuple(r) for r in got} == {("a", minute(0), "INFO", 2), ("a", minute(0), None, 1), ("a", minute(1), "INFO", 1)}
