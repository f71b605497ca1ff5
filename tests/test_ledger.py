import datetime
import math
import tempfile

import numpy as np

from kinlog.operators import ledger as L
from kinlog.plans import ledger as PL
from kinlog.sources.tables import LEDGER_COLUMNS, SCHEMAS

SCHEMA = "subject_id bigint, row_id bigint, " + ", ".join(f"{c} string" for c in LEDGER_COLUMNS)


def _row(subject, row_id, **cells):
    vals = {c: "" for c in LEDGER_COLUMNS}
    vals.update(cells)
    return (subject, row_id, *[vals[c] for c in LEDGER_COLUMNS])


def _ledger(spark):
    rows = [
        _row(1, 1, Date="2034/10/01", Day="Sun", Bowel="1", Condition_Num="3", Switchbot_Avg="20.00", Weather_Avg="10.1"),
        _row(1, 2, Date="2034/10/02", Day="Mon", Bowel="2", Condition_Num="4", Switchbot_Avg="21.00", Weather_Avg="n/a"),
        _row(1, 3, Date="2034/10/03", Day="tue", Bowel="", Condition_Num="2", Switchbot_Avg="22.50"),
        _row(1, 4, Date="10/03/34", Day="Sat", Bowel="0", Condition_Num="5", Switchbot_Avg="19.99"),
        _row(1, 5, Date="13/45", Day="Sat", Bowel="x", Condition_Num="", Switchbot_Avg=""),
        _row(2, 6, Date="2034-10-05", Day="Thu", Bowel="3", Condition_Num="1", Switchbot_Avg="21"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_audit_finds_each_planted_defect(spark):
    subjects = spark.createDataFrame([(1,), (2,), (3,)], "subject_id bigint")
    got = {(r.subject_id, r.row_id, r.check, r.detail) for r in L.audit_ledger(_ledger(spark), subjects).collect()}
    assert (1, 5, "bad-date", None) in got
    assert (1, 5, "bad-number", "Bowel") in got
    assert (1, 2, "bad-number", "Weather_Avg") in got
    assert (1, 3, "duplicate-date", None) in got and (1, 4, "duplicate-date", None) in got
    assert (3, None, "empty-ledger", None) in got
    assert not any(c == "header-mismatch" for *_, c, _ in got)


def test_header_mismatch_is_reported(spark):
    shifted = _ledger(spark).select("subject_id", "row_id", *reversed(LEDGER_COLUMNS))
    subjects = spark.createDataFrame([(1,)], "subject_id bigint")
    assert L.audit_ledger(shifted, subjects).where("check = 'header-mismatch'").count() == 1


def test_report_skips_blanks_and_matches_numpy(spark):
    rep = {r.subject_id: r for r in L.correlation_report(_ledger(spark)).collect()}
    r1 = rep[1]
    assert r1.rows == 5 and r1.weekend_rows == 3 and r1.weekday_rows == 2
    assert r1.n_indoor == 4 and str(r1.indoor_mean) == "20.87"
    assert r1.n_outdoor == 1 and r1.bowel_total == 3
    x = np.array([3, 4, 2, 5], dtype=float)
    y = np.array([20.0, 21.0, 22.5, 19.99])
    assert r1.n_pairs == 4 and math.isclose(r1.r, round(float(np.corrcoef(x, y)[0, 1]), 4), abs_tol=1e-9)
    assert math.isnan(rep[2].r) and rep[2].n_pairs == 1


def test_pairwise_correlation_counts_complete_pairs(spark):
    rows = {(r.subject_id, r.x, r.y): (r.n, r.r) for r in L.pearson_correlation(_ledger(spark)).collect()}
    assert len(rows) == 2 * 10
    n, r = rows[(1, "Bowel", "Condition_Num")]
    assert n == 3 and math.isclose(r, float(np.corrcoef([1, 2, 0], [3, 4, 5])[0, 1]), rel_tol=1e-9)


def test_lagged_correlation_uses_unique_dates(spark):
    rows = {(r.subject_id, r.lag_days): r.n for r in L.lagged_correlation(_ledger(spark)).collect()}
    assert rows[(1, 0)] == 2 and rows[(1, 1)] == 1 and rows[(2, 0)] == 1


def test_small_cells_are_suppressed(spark):
    got = L.small_cell_suppression(_ledger(spark), threshold=2).collect()
    assert all(r.suppressed and r.n is None and r.rows is None for r in got)
    got = {(str(r.month), r.day_text): r for r in L.small_cell_suppression(_ledger(spark), threshold=1).collect()}
    assert got[("2034-10-01", "Sat")].rows == 1 and not got[("2034-10-01", "Sat")].suppressed


def test_weekday_mismatch(spark):
    import datetime as dt
    dated = [("Sun", dt.date(2034, 10, 1)), ("Mon", dt.date(2034, 10, 2)), ("tue", dt.date(2034, 10, 3)),
             ("Sat", dt.date(2034, 10, 3))]
    expected = sum(1 for day, d in dated if d.strftime("%a") != day)
    got = {r.subject_id: r for r in L.weekday_coverage(_ledger(spark)).collect()}
    assert got[1].mismatched_rows == expected
    assert got[2].mismatched_rows == (0 if dt.date(2034, 10, 5).strftime("%a") == "Thu" else 1)


def test_ledger_datasets_are_read_back_unchanged(spark):
    odd = ['a,b', 'say "no"', "two\nlines", " spaced ", "日本語 😀", None, "", "\\", "'", "N/A"]
    rows = [(s, i, *[odd[(i + c) % len(odd)] if name != "Date" else ("2035/01/%02d" % (i + 1) if i else "13/45") for c, name in enumerate(LEDGER_COLUMNS)])
            for s in (1, 2) for i in range(5 * s)]
    ledger = spark.createDataFrame(rows + [(3, 99, *[None] * 25)], SCHEMAS["ledger_rows"])
    out = tempfile.mkdtemp(prefix="run-")
    manifest = {r.subject_id: tuple(r)[1:] for r in PL.export_ledger_job(ledger, out).collect()}
    day = lambda d: datetime.date(2035, 1, d)
    assert manifest == {1: (5, day(2), day(5)), 2: (10, day(2), day(10)), 3: (1, None, None)}
    for subject in (1, 2, 3):
        stored = spark.read.options(**PL.CSV_FORMAT, multiLine=True).csv(f"{out}/datasets/subject_id={subject}")
        assert stored.columns == LEDGER_COLUMNS
        expected = [tuple(x or "" for x in r[2:]) for r in rows + [(3, 99, *[None] * 25)] if r[0] == subject]
        assert [tuple(x or "" for x in r) for r in stored.collect()] == expected
