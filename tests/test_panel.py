import datetime as dt
from decimal import Decimal

from kinlog.operators.panel import compare_ledger_with_events, daily_panel
from kinlog.sources.tables import LEDGER_COLUMNS, SCHEMAS


def test_each_source_fills_its_own_columns(spark):
    day = lambda d: dt.date(2035, 1, d)
    time = dt.datetime(2035, 1, 9)
    subjects = spark.createDataFrame([(1, "p1", "home"), (2, "p2", "away")], "subject_id long, patient_id string, location_id string")
    row = lambda subject, i, date, condition, bowel: (subject, i, *[{"Date": date, "Condition_Num": condition, "Bowel": bowel}.get(c, "") for c in LEDGER_COLUMNS])
    ledger = spark.createDataFrame([row(1, 1, "2035/01/01", " 3 ", "0"), row(1, 2, "2035/01/02", "2", "1"), row(1, 3, "2035-01-02", "2", "1"),
                                    row(1, 4, "13/45", "1", "1"), row(2, 5, "2035/01/01", "n/a", ""), row(9, 6, "2035/01/01", "1", "1")], SCHEMAS["ledger_rows"])
    indoor = spark.createDataFrame([(1, day(1), 4, Decimal("21.50")), (1, day(3), 1, Decimal("20.00"))], "subject_id long, local_date date, n long, avg decimal(10,2)")
    events = spark.createDataFrame([("p1", day(1), 0, None), ("p2", day(4), None, 2), ("p1", None, 1, 1), ("p8", day(1), 1, 1)],
                                   "patient_id string, local_date date, Bowel long, Movi long")
    answer = lambda temp: '{"days":[{"temp":%s,"tempmin":1,"tempmax":9,"conditions":"Clear"}]}' % temp
    weather = spark.createDataFrame([(1, "home", "2035-01-01", time, 200, answer(4.5)), (2, "home", "2035-01-01", time, 200, answer(5.5)),
                                     (3, "home", "2035-01-01", time, 500, answer(7)), (4, "home", "2035-01-08", time, 200, answer(8))], SCHEMAS["weather_responses"])
    got = daily_panel(subjects, ledger, indoor, events, weather)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, day(1), 1, 3.0, 0.0, 4, Decimal("21.50"), 0, None, 5.5),
        (1, day(2), 2, None, None, 0, None, None, None, None),
        (1, day(3), 0, None, None, 1, Decimal("20.00"), None, None, None),
        (2, day(1), 1, None, None, 0, None, None, None, None),
        (2, day(4), 0, None, None, 0, None, None, 2, None)]


def test_ledger_and_events_are_compared_without_taking_missing_for_zero(spark):
    day = lambda d: dt.date(2035, 1, d)
    subjects = spark.createDataFrame([(1, "p1")], "subject_id long, patient_id string")
    row = lambda i, d, bowel, movi: (1, i, *[{"Date": f"2035/01/0{d}", "Bowel": bowel, "Movi": movi}.get(c, "") for c in LEDGER_COLUMNS])
    ledger = spark.createDataFrame([row(1, 1, "0", " 2 "), row(2, 2, "0", "x"), row(3, 3, "1", "1"), row(4, 3, "1", "1"), row(5, 4, "", "")], SCHEMAS["ledger_rows"])
    events = spark.createDataFrame([("p1", day(1), 0, 3), ("p1", day(2), None, 1), ("p1", day(3), 1, None), ("p1", day(5), 0, None), ("p9", day(1), 1, 1)],
                                   "patient_id string, local_date date, Bowel long, Movi long")
    got = compare_ledger_with_events(subjects, ledger, events)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (day(1), "Bowel", 0.0, 0, "agree"), (day(1), "Movi", 2.0, 3, "differ"),
        (day(2), "Bowel", 0.0, None, "ledger-only"), (day(2), "Movi", None, 1, "events-only"),
        (day(3), "Bowel", None, 1, "duplicate-ledger-date"), (day(3), "Movi", None, None, "duplicate-ledger-date"),
        (day(5), "Bowel", None, 0, "events-only")]
