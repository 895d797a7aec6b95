"""Results don't change with the session time zone, also where that zone skips an hour."""

import datetime as dt

from pyspark.sql import functions as F

from viewerlens.functions.time import floor_minutes
from viewerlens.operators.sequence import with_gap_sessions


def test_sessions_and_hours_across_a_clock_change(spark):
    start = dt.datetime(2024, 3, 10, 1, 0)
    rows = [(1, start + dt.timedelta(minutes=m)) for m in (0, 30, 60, 90, 125, 155, 200)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz")
    results, before = [], spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out = with_gap_sessions(df, ["k"], "ts", 1800, F.to_date("ts")).withColumn("hour", floor_minutes("ts", 60))
            results.append(sorted((r.ts, r.session_start, r.hour) for r in out.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
    assert len({s for _, s, _ in results[0]}) == 3
    assert all(h == t.replace(minute=0) for t, _, h in results[0])
