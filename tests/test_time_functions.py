import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.functions import time as T

UTC = dt.timezone.utc


def parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", F.unix_micros(T.parse_iso_timestamp("t")).alias("us")).collect()
    return {r.t: r.us for r in rows}


def micros(*args, tz=UTC):
    return int(dt.datetime(*args, tzinfo=tz).timestamp() * 1_000_000)


def test_parse_iso_offsets_fractions_and_junk(spark):
    got = parse(
        spark,
        [
            "2024-01-01T01:00:00+02:00",
            "2024-01-31T23:59:59.999999+00:00",
            "2024-03-25T11:45:01.8442Z",
            "2024-12-26T05:00:01.373646",
            "2024-01-03T00:00:01.109565+05:30",
            "junk",
            "",
            "2024-13-01T00:00:00Z",
            "2024-02-30T00:00:00Z",
            "01-02-2024T00:00:00Z",
            "2024-01-01 00:00:00",
            "2024-01-01T00:00:00.1234567Z",
        ],
    )
    assert got["2024-01-01T01:00:00+02:00"] == micros(2023, 12, 31, 23, 0, 0)
    assert got["2024-01-31T23:59:59.999999+00:00"] == micros(2024, 1, 31, 23, 59, 59) + 999_999
    assert got["2024-03-25T11:45:01.8442Z"] == micros(2024, 3, 25, 11, 45, 1) + 844_200
    assert got["2024-12-26T05:00:01.373646"] == micros(2024, 12, 26, 5, 0, 1) + 373_646
    assert got["2024-01-03T00:00:01.109565+05:30"] == micros(2024, 1, 2, 18, 30, 1) + 109_565
    for bad in ["junk", "", "2024-13-01T00:00:00Z", "2024-02-30T00:00:00Z", "01-02-2024T00:00:00Z",
                "2024-01-01 00:00:00", "2024-01-01T00:00:00.1234567Z"]:
        assert got[bad] is None, bad


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_helpers_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(micros(2024, 1, 31, 23, 59, 59) + 999_999,), (micros(2024, 3, 10, 7, 5, 0),), (None,)], "us long"
        ).select(F.timestamp_micros("us").alias("ts"))
        y, m, d = T.utc_date_parts("ts")
        rows = df.select(
            y.alias("y"), m.alias("m"), d.alias("d"), T.iso_utc_text("ts").alias("iso"),
            T.utc_day_path("ts").alias("path"), F.unix_micros(T.utc_hour_start("ts")).alias("hour"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (rows[0].y, rows[0].m, rows[0].d) == (2024, 1, 31)
    assert rows[0].iso == "2024-01-31T23:59:59.999999+00:00"
    assert rows[0].path == "year=2024/month=1/day=31/"
    assert rows[1].iso == "2024-03-10T07:05:00.000000+00:00"
    assert rows[1].hour == micros(2024, 3, 10, 7, 0, 0)
    assert rows[2].y is None and rows[2].iso is None
    assert rows[2].path == "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__/day=__HIVE_DEFAULT_PARTITION__/"


from hypothesis import given, settings
from hypothesis import strategies as st

import brute


@settings(max_examples=3, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31)),
            st.sampled_from(["", "Z", "+00:00", "+05:30", "-05:00", "+14:00"]),
            st.integers(0, 6),
            st.sampled_from(["T", " ", "t"]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_parse_matches_python_rule(spark, cases):
    texts = []
    for moment, offset, digits, sep in cases:
        text = moment.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
        if digits:
            text += "." + f"{moment.microsecond:06d}"[:digits]
        texts.append(text + offset)
    got = parse(spark, texts)
    for text in texts:
        assert got[text] == brute.micros(brute.parse_iso(text)), text
