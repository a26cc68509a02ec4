import json

from pyspark.sql import functions as F

from conftest import messages_frame
from streamward.operators import transactions as T


def decode(spark, values):
    m = messages_frame(spark, values)
    return ({r["offset"]: r for r in T.decode_transactions(m).collect()},
            {r["offset"] for r in T.transaction_rejects(m).collect()})


def test_fields_are_typed_strictly(spark):
    # Made-up transaction messages exercising each JSON type rule.
    values = [
        '{"income": 1, "fraud_bool": 1, "payment_type": "DEBIT", "month": 7}',
        '{"income": "2.5", "fraud_bool": 1.0, "payment_type": 5, "month": "7"}',
        '{"income": NaN, "velocity_24h": 2.75e1, "payment_type": " debit", "user_id": {"a": 1}}',
        '{"income": -3.5, "fraud_bool": 12345678901, "source_id": null, "extra": [1, 2]}',
    ]
    ok, rejected = decode(spark, values)
    assert rejected == set()
    assert ok[0]["income"] == 1.0 and ok[0]["fraud_bool"] == 1
    assert ok[0]["payment_type"] == "DEBIT" and ok[0]["month"] == 7
    assert ok[1]["income"] is None and ok[1]["fraud_bool"] is None
    assert ok[1]["payment_type"] is None and ok[1]["month"] is None
    assert ok[2]["income"] is None and ok[2]["velocity_24h"] == 27.5
    assert ok[2]["payment_type"] == " debit" and ok[2]["user_id"] is None
    assert ok[3]["income"] == -3.5 and ok[3]["fraud_bool"] is None
    assert ok[3]["source_id"] is None


def test_malformed_messages_are_rejected(spark):
    values = [None, "", "not json", '{"income": 1', "[1, 2]", '"text"', "42", "null",
              '{"income":1}] trailing', '{"income":1}]', '{"income":1}],[{"income":2}', '{"income":1},{"income":2}', '{"income":1}}',
              "{'income': 1}", '{"income": 4}', '{"income": NaN} ']
    ok, rejected = decode(spark, values)
    assert set(ok) == {14, 15}
    assert rejected == set(range(14))


def test_event_time_falls_back_to_broker_time(spark):
    ok, _ = decode(spark, ['{"event_time": 1700000000.9}', '{"event_time": null}'])
    assert ok[0]["event_ts"].timestamp() == 1700000000.9
    assert ok[1]["event_ts"] == ok[1]["msg_ts"]


def test_replayed_offsets_count_once(spark):
    m = messages_frame(spark, ['{"income": 1}', '{"income": 2}'])
    doubled = m.unionByName(m)
    assert T.decode_transactions(doubled).count() == 2


def test_round_trip_through_published_messages(spark, sf001):
    from streamward.operators.upkeep import transaction_messages
    from streamward.sources.tables import read_table
    decoded = T.decode_transactions(read_table(spark, sf001, "txn_messages"))
    published = transaction_messages(decoded)
    framed = published.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.monotonically_increasing_id()) \
        .withColumn("msg_ts", F.current_timestamp())
    again = T.decode_transactions(framed, dedupe=False)
    cols = [c for c in decoded.columns if c not in ("partition", "offset", "msg_ts", "event_ts")]
    assert decoded.select(cols).exceptAll(again.select(cols)).count() == 0
    assert again.select(cols).exceptAll(decoded.select(cols)).count() == 0
    assert json.loads(published.first()["value"]).keys() >= {"income", "source_id"}
