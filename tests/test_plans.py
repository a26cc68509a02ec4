"""Plan checks: the hot paths stay in the JVM and shuffle the topic once."""

import contextlib
import io
import re

import pytest

from streamward.plans import fraud, monitoring, reviews


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [fraud.score_transactions, fraud.top_rules, fraud.rule_log,
                                 reviews.sentiment_summary, monitoring.counter_rate,
                                 monitoring.parse_logs])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scoring_reads_the_topic_with_one_row_shuffle(spark, sf0001):
    text = plan_text(fraud.rule_log(spark, sf0001))
    tree = text.split("\n\n")[0]
    # The rows go through one hash exchange (replay removal and numbering share it);
    # the other exchanges carry only per-bucket counts.
    main = tree.split("BroadcastExchange")[0]
    assert len(re.findall(r"\bExchange\b", main)) == 1
