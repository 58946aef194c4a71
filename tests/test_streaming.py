"""The streaming feature job equals the batch job, whatever the batches."""

from __future__ import annotations

import datetime as dt

from lendscore.operators.transactions import transaction_features
from lendscore.session import scratch_path
from lendscore.streaming.transactions import current_features, feed_schema, run_feature_stream, start_feature_stream

AS_OF = dt.date(2019, 2, 15)


def _row(txn_id, acct, code, day, amount, load_day, txn_day=None):
    txn_day = txn_day or day
    return (txn_id, acct, code, dt.datetime.combine(txn_day, dt.time(10)), day, amount, "D", None, None,
            dt.datetime.combine(load_day, dt.time(2)))


def _feed_rows():
    d = dt.date
    return [
        [_row(1, "A", 101, d(2019, 1, 7), 10.0, d(2019, 1, 8)), _row(2, "A", 201, d(2019, 1, 7), 4.0, d(2019, 1, 8)),
         _row(3, "B", 301, d(2018, 12, 3), 7.0, d(2018, 12, 4))],
        # A repeated delivery of txn 1 and a late in-window row for B.
        [_row(1, "A", 101, d(2019, 1, 7), 10.0, d(2019, 1, 8)), _row(4, "B", 301, d(2018, 11, 20), 3.0, d(2019, 1, 15)),
         _row(5, "A", 101, d(2019, 1, 14), None, d(2019, 1, 15))],
        # A late row outside the window changes nothing; code 999 is unknown.
        [_row(6, "C", 101, d(2018, 7, 30), 50.0, d(2018, 9, 20)), _row(7, "A", 999, d(2019, 1, 20), 5.0, d(2019, 1, 21)),
         _row(8, "A", 501, d(2019, 1, 31), 12.5, d(2019, 2, 2)), _row(2, "A", 201, d(2019, 1, 7), 4.0, d(2019, 1, 8))],
    ]


def _codes(spark):
    return spark.createDataFrame([(101, "ATM"), (201, "POS"), (301, "UBP"), (501, "FT_out"), (601, "FT_in")],
                                 "txn_code int, channel string")


def _write_feed(spark, batches, path):
    for rows in batches:
        spark.createDataFrame(rows, feed_schema()).coalesce(1).write.mode("append").parquet(path)


def _batch_result(spark, batches):
    rows = [r for b in batches for r in b]
    return transaction_features(spark.createDataFrame(rows, feed_schema()), _codes(spark), AS_OF)


def _as_dict(df):
    return {r["ACCOUNT_NUM"]: tuple(r) for r in df.collect()}


def test_stream_equals_batch_for_any_cut(spark):
    batches = _feed_rows()
    expected = _as_dict(_batch_result(spark, batches))
    assert set(expected) == {"A", "B"}
    for per_batch in (1, 2, 3):
        feed, state = scratch_path(spark, "feed"), scratch_path(spark, "state")
        _write_feed(spark, batches, feed)
        got = _as_dict(run_feature_stream(spark, feed, _codes(spark), state, AS_OF, files_per_batch=per_batch))
        assert got == expected


def test_stream_restart_resumes_from_checkpoint(spark):
    batches = _feed_rows()
    feed, state = scratch_path(spark, "feed"), scratch_path(spark, "state")
    _write_feed(spark, batches[:2], feed)
    run_feature_stream(spark, feed, _codes(spark), state, AS_OF, files_per_batch=1)
    partial = _as_dict(current_features(spark, state))
    assert partial == _as_dict(_batch_result(spark, batches[:2]))
    # New files arrive after a stop; the restarted query picks up where it left off.
    _write_feed(spark, batches[2:], feed)
    query = start_feature_stream(spark, feed, _codes(spark), state, AS_OF, files_per_batch=1)
    query.awaitTermination()
    assert _as_dict(current_features(spark, state)) == _as_dict(_batch_result(spark, batches))
