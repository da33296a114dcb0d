"""Shop times do not depend on the session's time zone, daylight saving included."""

import pytest
from pyspark.sql import functions as F

from retail_spark.functions.formatting import iso_utc_millis, locale_datetime
from retail_spark.sources.documents import check_documents


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_archive_dates_around_a_clock_change(zoned):
    body = '{"id": %d, "user_id": 1, "total_amount": 1, "order_date": "2025-11-02T0%d:30:00.000Z", "items": []}'
    docs = zoned.createDataFrame([(i, body % (i, i)) for i in (5, 6)], "doc_id long, body string")
    found = check_documents(docs).select("doc_id", F.col("order_date").cast("string")).collect()
    assert sorted(map(tuple, found)) == [(5, "2025-11-02 05:30:00"), (6, "2025-11-02 06:30:00")]


def test_formats_of_a_time_that_clocks_skip(zoned):
    times = zoned.sql("select timestamp_ntz'2025-03-09 02:30:05.120' t union all select timestamp_ntz'2025-12-31 12:00:00' union all select null")
    found = {tuple(r) for r in times.select(locale_datetime(F.col("t")), iso_utc_millis(F.col("t"))).collect()}
    assert found == {("3/9/2025, 2:30:05 AM", "2025-03-09T02:30:05.120Z"), ("12/31/2025, 12:00:00 PM", "2025-12-31T12:00:00.000Z"), (None, None)}
