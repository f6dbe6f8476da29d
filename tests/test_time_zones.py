"""Results do not depend on the session time zone."""

import os

from barsmith.plans import daily_jobs
from tests.conftest import data_root


def test_localize_independent_of_session_zone(spark):
    tables = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted((r["symbol"], r["local_time"], r["trading_date"]) for r in daily_jobs.localize_bars(spark, tables).collect())
        gold_utc = sorted(tuple(r) for r in daily_jobs.gold_table(spark, tables).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = sorted((r["symbol"], r["local_time"], r["trading_date"]) for r in daily_jobs.localize_bars(spark, tables).collect())
        gold_tokyo = sorted(tuple(r) for r in daily_jobs.gold_table(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == tokyo
    assert gold_utc == gold_tokyo
