"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import math
import os

import duckdb
import pytest

from streamward.plans import monitoring, reviews

TABLES = ["labelled_reviews", "model_registry", "model_metrics", "metric_samples",
          "container_logs"]
CASES = [(reviews, name) for name in reviews.REFERENCE_SQL] + \
        [(monitoring, name) for name in monitoring.REFERENCE_SQL]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, sf001, module, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    want_rel = con.sql(module.REFERENCE_SQL[name])
    cols = want_rel.columns
    want = sorted((tuple(_norm(v) for v in r) for r in want_rel.fetchall()), key=repr)
    got_df = getattr(module, name)(spark, sf001).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert got == want
