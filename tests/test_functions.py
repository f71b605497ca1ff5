import hashlib
import uuid

from pyspark.sql import functions as F

from kinlog.functions.dates import ledger_date_parts, parse_local_timestamp, timestamp_family
from kinlog.functions.ids import sha1_prefix, uuid5_url
from kinlog.functions.numbers import finite_number, plain_decimal_text


def test_uuid5_matches_python(spark):
    names = ["https://example.org/fhir/Patient/p1", "https://example.org/fhir/fact/Observation/x-ü", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = dict(df.select("n", uuid5_url(F.col("n")).alias("u")).collect())
    for n in names:
        assert got[n] == str(uuid.uuid5(uuid.NAMESPACE_URL, n))
    assert got[names[0]] == "cb0a39d6-117a-5cfa-8867-98d0816d8d42"


def test_sha1_prefix(spark):
    df = spark.createDataFrame([("a|b|c",)], "t string")
    assert df.select(sha1_prefix(F.col("t"))).first()[0] == hashlib.sha1(b"a|b|c").hexdigest()[:12]


def test_finite_number_rejects_non_finite(spark):
    vals = ["21.4", " 22 ", "NaN", "inf", "22,5", "", None, "-0.5", "1e2", "20d"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(finite_number(F.col("v"))).collect()]
    assert got == [21.4, 22.0, None, None, None, None, None, -0.5, 100.0, None]


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([(36.6,), (68.0,), (100.0,), (2.5,), (0.05,)], "v double")
    assert [r[0] for r in df.select(plain_decimal_text(F.col("v"))).collect()] == ["36.6", "68", "100", "2.5", "0.05"]


def test_ledger_dates(spark):
    rows = ["2034-10-01", "2034/1/5", "10/05/2034", "10/05/34", "13/45", " 2034/10/07 ", "", None, "2034-02-30"]
    df = spark.createDataFrame([(r,) for r in rows], "d string")
    d, f = ledger_date_parts(F.col("d"))
    got = [(str(r[0]) if r[0] else None, r[1]) for r in df.select(d, f).collect()]
    assert got == [("2034-10-01", "yyyy-MM-dd"), ("2034-01-05", "yyyy/MM/dd"), ("2034-10-05", "MM/dd/yyyy"),
                   ("2034-10-05", "MM/dd/yy"), (None, None), ("2034-10-07", "yyyy/MM/dd"), (None, None),
                   (None, None), (None, None)]


def test_history_timestamps_are_zone_independent(spark):
    rows = ["2034-10-02T17:00:00+09:00", "2034-10-02T08:00:00Z", "2034-10-02 17:00", "2034/10/02 17:00",
            "10/02/2034 17:00", "invalid", "timestamp"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = df.select(timestamp_family(F.col("t")), parse_local_timestamp(F.col("t")).cast("string")).collect()
    assert [r[0] for r in got] == ["iso-offset", "iso-offset", "iso-naive", "slash", "unparsed", "unparsed",
                                   "unparsed"]
    assert [r[1] for r in got[:4]] == ["2034-10-02 17:00:00"] * 4
    assert all(r[1] is None for r in got[4:])


def test_local_time_ignores_session_zone(spark):
    import datetime as dt

    from kinlog.functions.dates import local_time, minute_of
    # Instants around a daylight-saving change of the session zone.
    instants = [dt.datetime(2035, 3, 11, 7, 30, 15, tzinfo=dt.timezone.utc),
                dt.datetime(2035, 11, 4, 5, 30, 59, tzinfo=dt.timezone.utc),
                dt.datetime(2034, 12, 31, 15, 0, 0, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(i,) for i in instants], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([str(r[0]) for r in df.select(minute_of(local_time(F.col("t")))).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2] == [
        "2035-03-11 16:30:00", "2035-11-04 14:30:00", "2035-01-01 00:00:00"]
