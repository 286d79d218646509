"""Streaming jobs on small built feeds: landing exactly once across restarts, Silver cleaning
equal to the batch rule whatever the stop points, and the current-state table equal to its
batch form whatever the micro-batches."""

from __future__ import annotations

import datetime as dt
import json
import os

from estrato.plans.events import land_feed, stream_clean_events_watermarked
from estrato.sources.events import FEED_SCHEMA, valid_events
from estrato.streaming import activity, cleaning, history, upsert
from estrato.streaming.feed import feed_stream, read_landed
from estrato.streaming.receipts import receive


def _body(event_id, uf, ts, taxa, ano=2024, pretty=False):
    obj = {"event_id": event_id, "event_type": "nova_medicao_desempenho", "event_timestamp": ts,
           "uf_sigla": uf, "ano": ano, "taxa_alfabetizacao": taxa, "meta_pactuada": 60.0}
    return json.dumps(obj, indent=2 if pretty else None)


def _feed_rows():
    """A made-up feed with resends, a correction, a late event and broken bodies."""
    t0 = dt.datetime(2025, 3, 1, 10, 0)
    rows = []
    seq = 0

    def add(body, minutes):
        nonlocal seq
        rows.append((seq, t0 + dt.timedelta(minutes=minutes), body))
        seq += 1

    add(_body("e1", "sp", "2025-03-01T10:00:00+00:00", 50.0), 0)
    add(_body("e2", " RJ", "2025-03-01T10:05:00.123456+00:00", 60.0, pretty=True), 5)
    add('{"event_id": "e3", "ano": "2024"}', 6)  # invalid: year as text
    add("{\"event_id\": \"e4\"", 7)  # invalid: truncated
    add(_body("e1", "sp", "2025-03-01T10:00:00+00:00", 50.0, pretty=True), 60 * 24)  # resend, next day
    add(_body("e2", "RJ", "2025-03-01T10:05:00.123456+00:00", 61.0), 60 * 25)  # correction
    add(_body("e5", "SP", "2025-02-20T08:00:00Z", 40.0), 60 * 26)  # very late
    add("{}", 60 * 27)
    add("[]", 60 * 27)
    return rows


def _write_round(spark, rows, folder):
    spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(folder)


def test_upsert_replay_of_a_batch_changes_nothing(spark, scratch):
    rows = _feed_rows()
    ev = upsert.upsert_input(valid_events(spark.createDataFrame(rows, FEED_SCHEMA)))
    state = os.path.join(scratch, "state")
    upsert.merge_batch(spark, ev, 0, state)
    once = sorted((tuple(r) for r in upsert.read_state(spark, state).collect()), key=repr)
    upsert.merge_batch(spark, ev, 0, state)
    assert sorted((tuple(r) for r in upsert.read_state(spark, state).collect()), key=repr) == once


def test_landing_reads_files_and_folders_and_a_grown_file(spark, scratch):
    rows = _feed_rows()
    landed = {}
    for kind in ("file", "folder"):
        source, lake = os.path.join(scratch, kind), os.path.join(scratch, f"lake-{kind}")
        for end in (4, len(rows)):
            frame = spark.createDataFrame(rows[:end], FEED_SCHEMA)
            os.makedirs(source, exist_ok=True)
            if kind == "folder":
                frame.coalesce(2).write.mode("overwrite").parquet(os.path.join(source, "eventos.parquet"))
            else:
                frame.toPandas().astype({"arrival_ts": "datetime64[us]"}).to_parquet(os.path.join(source, "eventos.parquet"))
            bronze = land_feed(spark, source, lake)
        landed[kind] = sorted((r.seq, r.arrival_ts) for r in read_landed(spark, bronze).collect())
    assert landed["file"] == landed["folder"]
    assert [seq for seq, _ in landed["file"]] == [0, 1, 4, 5, 6, 7]


def _deliver(spark, rows, source):
    """Store the made-up feed as the source table ``eventos``."""
    spark.createDataFrame(rows, FEED_SCHEMA).write.mode("overwrite").parquet(os.path.join(source, "eventos.parquet"))


def test_an_interrupted_receipt_loses_and_repeats_nothing(spark, scratch):
    rows, source, lake = _feed_rows(), os.path.join(scratch, "source"), os.path.join(scratch, "lake")
    inbox = os.path.join(lake, "inbox", "eventos")
    _deliver(spark, rows[:2], source)
    land_feed(spark, source, lake)
    # The next receipt stops before it has committed: some of its files are there, others are not.
    spark.createDataFrame(rows[2:6], FEED_SCHEMA).write.parquet(os.path.join(inbox, "until-5-interrupted"))
    os.remove(os.path.join(inbox, "until-5-interrupted", "_SUCCESS"))
    _deliver(spark, rows, source)
    bronze = land_feed(spark, source, lake)
    assert sorted(r.seq for r in read_landed(spark, bronze).collect()) == [0, 1, 4, 5, 6, 7]
    # A run that stops after landing, before its receipts are marked as read, lands nothing twice.
    for folder, _, files in os.walk(inbox):
        if "_READ" in files:
            os.remove(os.path.join(folder, "_READ"))
    assert read_landed(spark, land_feed(spark, source, lake)).count() == 6


def test_receipts_follow_arrival_days_and_hold_each_delivery_once(spark, scratch):
    feed = spark.createDataFrame(_feed_rows(), FEED_SCHEMA)
    received = receive(spark, feed, os.path.join(scratch, "inbox"), days=1)
    assert [r.last for r in received] == [3, 8]
    assert [sorted(r.seq for r in spark.read.parquet(x.path).collect()) for x in received] == [[0, 1, 2, 3], [4, 5, 6, 7, 8]]
    assert receive(spark, feed, os.path.join(scratch, "inbox")) == received
    empty = receive(spark, feed.limit(0), os.path.join(scratch, "empty"))
    assert [r.last for r in empty] == [None] and spark.read.parquet(empty[0].path).count() == 0


def test_watermarked_query_drops_only_late_events(spark, scratch):
    rows = _feed_rows()
    _deliver(spark, rows, scratch)
    got = sorted(r.event_id for r in stream_clean_events_watermarked(spark, scratch, "1 hour", days=1).collect() if r.event_id)
    # Of the second day, the resend of e1 is a repeat, the correction of e2 is on time and e5 is late.
    assert got == ["e1", "e2", "e2"]
    got = sorted(r.event_id for r in stream_clean_events_watermarked(spark, scratch, "30 days", days=1).collect() if r.event_id)
    assert got == ["e1", "e2", "e2", "e5"]


def test_history_is_the_same_by_day_replayed_and_in_parts(spark, scratch):
    valid = valid_events(spark.createDataFrame(_feed_rows(), FEED_SCHEMA)).persist()
    expected = sorted(map(tuple, history.apply_deliveries(spark, valid, os.path.join(scratch, "once")).collect()))
    first, second = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    when = {"e1": dt.datetime(2025, 3, 1, 10), "e2": dt.datetime(2025, 3, 1, 10, 5, 0, 123456)}
    kind = "nova_medicao_desempenho"
    # SP keeps its first version: its resend changes nothing and the late event is older. RJ is corrected.
    assert expected == [
        ("RJ", 2024, first, second, "e2", kind, when["e2"], 60.0, 60.0),
        ("RJ", 2024, second, None, "e2", kind, when["e2"], 61.0, 60.0),
        ("SP", 2024, first, None, "e1", kind, when["e1"], 50.0, 60.0),
    ]
    parts = os.path.join(scratch, "parts")
    for piece in ("seq > 4", "seq = 0", "seq < 5", "seq = 4", "seq > 4"):
        history.apply_deliveries(spark, valid.filter(piece), parts)
    assert sorted(map(tuple, history.read_history(spark, parts).collect())) == expected
    current = history.read_history(spark, parts).filter("lote_fim is null").drop("lote", "lote_fim")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, upsert.upsert_batch_frame(valid).drop("eventos").collect()))


def test_periods_do_not_depend_on_micro_batches(spark, scratch):
    start = dt.datetime(2026, 3, 1, 23, 55)
    offsets = [0, 599.5, 1199.5, 1799.6, 1799.6, 4000]  # seconds; a pause of exactly ten minutes does not end a period
    rows = [(k, start + dt.timedelta(seconds=s), "{}" if k % 2 else "no") for k, s in enumerate(offsets)]
    expected = [
        (start, start + dt.timedelta(seconds=1199.5), 3, 2, None),
        (start + dt.timedelta(seconds=1799.6), start + dt.timedelta(seconds=1799.6), 2, 1, 600.1),
        (start + dt.timedelta(seconds=4000), start + dt.timedelta(seconds=4000), 1, 0, 2200.4),
    ]
    for name, parts in {"once": [rows], "mixed": [rows[4:], rows[1:2], rows[:1] + rows[2:4]]}.items():
        feed, slices, checkpoint = (os.path.join(scratch, name, d) for d in ("feed", "slices", "checkpoint"))
        for part in parts:
            _write_round(spark, part, feed)
            activity.start_activity(feed_stream(spark, feed), slices, checkpoint).awaitTermination()
        assert sorted(map(tuple, activity.read_activity(spark, slices).collect())) == expected
