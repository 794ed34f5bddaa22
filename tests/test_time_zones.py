"""Day- and time-keyed results do not move with the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from subscription_warehouse import jobs

DAY_KEYED = ["charges_by_sync_day", "orphan_charges", "late_rows_report", "signup_cohorts",
             "union_daily_batches", "stg_user", "dim_date", "user_profile_history", "expired_card_active_users"]


def _rows(spark, job, location):
    df = getattr(jobs, job)(spark, location)
    # Instants are compared as epoch microseconds, which no zone can shift.
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", DAY_KEYED)
def test_same_rows_in_any_session_zone(spark, odd, job):
    utc = _rows(spark, job, odd)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        far = _rows(spark, job, odd)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == far
