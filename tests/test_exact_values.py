"""Values that must survive or be refused exactly, on small made-up rows."""

from conftest import messages_frame

from streamward.operators import transactions as T
from streamward.operators import vehicles as V
from streamward.plans import fraud, monitoring, reviews


def test_only_whole_json_objects_are_accepted(spark):
    bad = ['{"income":1} trailing', '{"income":1}{"income":2}', '{"income":1},{"income":2}', "{'income':1}", "[]", "", None]
    good = ['{"income":1}', ' {"income":NaN, "event_time":1e20} ']
    got = T.decode_transactions(messages_frame(spark, bad + good)).collect()
    assert sorted(r.offset for r in got) == [7, 8]
    assert all(r.event_ts == r.msg_ts for r in got)


def test_base64_with_a_line_break_is_refused(spark):
    row = spark.createDataFrame([("/9j/\n",), ("/9j\n",), ("/9j/",)], "t string")
    assert [r[0] is None for r in row.select(V.strict_base64(row.t)).collect()] == [True, True, False]


def test_deleted_tables_go_by_their_names(spark, sf0001):
    names = {r.table_name for r in fraud.cascade_delete(spark, sf0001).collect()}
    assert {"score_transactions", "fraud_alerts", "raw_archive", "rule_log", "feature_store"} == names


def test_no_alert_after_the_last_sample(spark, sf0001):
    last = monitoring.samples(spark, sf0001).agg({"ts": "max"}).first()[0]
    assert monitoring.alert_rules_all(spark, sf0001).where(f"eval_time > timestamp'{last}'").count() == 0
    assert monitoring.alert_firing_minutes(spark, sf0001).count() == 10


def test_published_reviews_come_back(spark, sf0001):
    sent = reviews.publish_reviews(spark, sf0001)
    assert sent.count() == reviews.labelled(spark, sf0001).count() and sent.where("review LIKE ' %'").count() == 0


def test_newest_alerts(spark, sf0001):
    rows = fraud.latest_alerts(spark, sf0001, 5).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.created_at for r in rows] == sorted((r.created_at for r in rows), reverse=True)
