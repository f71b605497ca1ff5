"""Retry suppression of one batch after another, on deliveries made up for the test."""

import datetime as dt
import tempfile

from kinlog.streaming import retries as R

SCHEMA = "subject_id bigint, event_id string, local_ts timestamp_ntz, temperature double, stored_at timestamp, payload_id bigint, kind int"


def _delivery(payload_id, event_id, minute):
    return (1, event_id, dt.datetime(2035, 1, 1, 8, minute), 20.0, dt.datetime(2035, 1, 1, 9, 0, payload_id), payload_id, R._DELIVERY)


def _new_id(event_id):
    return (1, event_id, None, None, None, None, R._NEW_ID)


def test_only_minutes_of_kept_deliveries_count_in_later_batches(spark):
    minutes = f"{tempfile.mkdtemp(prefix='run-')}/minutes"
    repeats = []
    for batch_id, rows in enumerate([
        [_new_id("a"), _delivery(2, "a", 5), _delivery(1, "a", 1)],  # the second to be stored repeats the first
        [_delivery(3, "", 5), _delivery(4, "", 1), _delivery(5, "a", 7), _delivery(6, "", 5)],
    ]):
        marked = R.mark_repeats(spark.createDataFrame(rows, SCHEMA), batch_id, minutes)
        repeats.append({r.payload_id for r in R.deliveries(marked).where("is_repeat").collect()})
        R.write_minutes(marked, batch_id, minutes)
    assert repeats == [{2}, {4, 5, 6}]
