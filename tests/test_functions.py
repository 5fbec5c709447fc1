import datetime as dt

from pyspark.sql import functions as F

from tunestar.functions import (
    calendar_columns,
    epoch_ms_to_timestamp,
    file_day,
    is_valid_user_id,
    strip_double_quotes,
    uuid_from_columns,
    year_or_null,
)


def test_calendar_parts_ignore_session_time_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    rows = [(1541106106796,), (1543190379796,), (1546214400000,), (1609459200000,)]
    df = spark.createDataFrame(rows, "ts long").select(epoch_ms_to_timestamp("ts").alias("st"))
    got = [tuple(r) for r in df.select("st", *calendar_columns("st")).orderBy("st").collect()]
    assert got == [
        (dt.datetime(2018, 11, 1, 21, 1, 46, 796000), 21, 1, 44, 11, 2018, 3),
        (dt.datetime(2018, 11, 25, 23, 59, 39, 796000), 23, 25, 47, 11, 2018, 6),
        (dt.datetime(2018, 12, 31, 0, 0), 0, 31, 1, 12, 2018, 0),
        (dt.datetime(2021, 1, 1, 0, 0), 0, 1, 53, 1, 2021, 4),
    ]


def test_user_id_validity(spark):
    values = ["42", "", " 42", "42 ", "007", "9223372036854775807", "9223372036854775808", "4a", None]
    df = spark.createDataFrame([(v,) for v in values], "u string")
    got = [r[0] for r in df.select(is_valid_user_id("u")).collect()]
    assert got == [True, False, False, False, True, True, False, False, False]


def test_text_cleaning(spark):
    # made-up user agents and years for the test
    df = spark.createDataFrame([('"a"b"', 0), (None, 1999), ('plain', None)], "ua string, y long")
    got = [tuple(r) for r in df.select(strip_double_quotes("ua"), year_or_null("y")).collect()]
    assert got == [("ab", None), (None, 1999), ("plain", None)]


def test_file_day_and_ids(spark):
    df = spark.createDataFrame([("log_data/2019/01/2019-01-07-events.json",), ("log_data/README.txt",)], "p string")
    assert [r[0] for r in df.select(file_day("p")).collect()] == [dt.date(2019, 1, 7), None]
    ids = spark.createDataFrame([("a", None), ("a", "b"), (None, "ab")], "x string, y string").select(
        uuid_from_columns(F.col("x"), F.col("y")).alias("id"))
    got = [r[0] for r in ids.collect()]
    assert len(set(got)) == 3 and all(len(i) == 36 for i in got)


def test_millisecond_spans_ignore_daylight_saving(spark):
    from tunestar.functions import ntz_diff_ms
    df = spark.sql("SELECT timestamp_ntz'2019-03-10 00:06:37.905' AS a, timestamp_ntz'2019-03-10 02:50:18.684' AS b")
    assert df.select(ntz_diff_ms("b", "a")).first()[0] == 9820779
