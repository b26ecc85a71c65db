"""Days of the daily rent statistics follow UTC, not the session."""

import datetime as dt

from sparktab.streaming.listings import outcode_day_rows


def test_days_do_not_depend_on_the_time_zone(spark):
    rows = spark.sql("SELECT 1L AS listing_id, timestamp_seconds(86400 * 365 - 60) AS saleEstimate_ingestedAt, 'ab1' AS outcode, "
                     "900.0D AS rentEstimate_currentPrice")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert outcode_day_rows(rows).first().day == dt.date(1970, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
