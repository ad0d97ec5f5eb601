"""Stream jobs: late data, sessions, counters, and agreement with a brute-force replay.

Message logs here are written as ordered segment files, one micro-batch each.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripkit import fs
from tripkit.session import new_run_dir
from tripkit.sources.tables import read_messages
from tripkit.streaming import jobs, source
from tripkit.streaming.sinks import KeyedTableSink, run_available

DAY = dt.datetime(2020, 10, 1)


def _write_log(batches: list[list[str]]) -> str:
    """One Parquet segment per batch, written in order (older files first)."""
    folder = tempfile.mkdtemp(prefix="ride-log-")
    offset = 0
    for i, values in enumerate(batches):
        n = len(values)
        table = pa.table({
            "msg_offset": pa.array(range(offset, offset + n), pa.int64()),
            "topic_partition": pa.array([0] * n, pa.int32()),
            "produced_at": pa.array([DAY + dt.timedelta(seconds=offset + k) for k in range(n)], pa.timestamp("us", tz="UTC")),
            "value": pa.array(values, pa.string()),
        })
        path = os.path.join(folder, f"segment-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        offset += n
    return folder


def _msg(t: str, pu: int = 1, **extra) -> str:
    body = {"lpep_pickup_datetime": f"2020-10-01 {t}", "lpep_dropoff_datetime": f"2020-10-01 {t}",
            "PULocationID": pu, "DOLocationID": 2, "passenger_count": 1.0, "trip_distance": 1.0,
            "tip_amount": 1.0, "total_amount": 5.0}
    body.update(extra)
    return json.dumps(body)


def _stream(spark, folder):
    return source.read_topic_log(spark, folder, glob="*.parquet", files_per_batch=1)


def test_late_rows_are_dropped_one_batch_after_the_watermark_passes(spark):
    log = _write_log([
        [_msg("00:01:00"), _msg("00:04:00")],
        [_msg("00:06:00")],
        [_msg("00:02:00"), _msg("00:09:00")],
        [_msg("00:03:00"), _msg("00:05:30")],
        [_msg("00:11:00")],
    ])
    sink = jobs.tumbling_counts_stream(spark, _stream(spark, log), new_run_dir(spark, "late"))
    got = sorted((r.window_start.replace(tzinfo=None), r.num_trips) for r in sink.read().collect())
    assert [(w.strftime("%H:%M"), n) for w, n in got] == [("00:00", 3), ("00:05", 3)]


def test_complete_mode_counts_every_row(spark):
    log = _write_log([[_msg("00:01:00"), _msg("00:04:00")], [_msg("00:06:00")], [_msg("00:02:00"), _msg("00:09:00")],
                      [_msg("00:03:00"), _msg("00:05:30")], [_msg("00:11:00")]])
    sink = jobs.complete_counts_stream(spark, _stream(spark, log), new_run_dir(spark, "complete"))
    got = sorted(r.num_trips for r in sink.read().collect())
    assert got == [1, 3, 4]


def test_sessions_merge_at_exactly_one_gap(spark):
    log = _write_log([[_msg("00:00:00"), _msg("00:05:00"), _msg("00:10:01")], [_msg("01:00:00", pu=9)]])
    sink = jobs.session_streaks_stream(spark, _stream(spark, log), new_run_dir(spark, "sessions"))
    rows = sorted((r.window_start.strftime("%H:%M:%S"), r.window_end.strftime("%H:%M:%S"), r.num_trips)
                  for r in sink.read().where("PULocationID = 1").collect())
    assert rows == [("00:00:00", "00:10:00", 2), ("00:10:01", "00:15:01", 1)]


def test_threshold_counter_excludes_nan_text_and_exact_threshold(spark):
    # Made-up messages, including broken JSON, NaN and a distance sent as text.
    values = [_msg("00:00:01", trip_distance=5.0), _msg("00:00:02", trip_distance=5.01),
              _msg("00:00:03").replace('"trip_distance": 1.0', '"trip_distance": NaN'),
              _msg("00:00:04").replace('"trip_distance": 1.0', '"trip_distance": "7.5"'),
              '{"lpep_pickup_', ""]
    log = _write_log([values])
    counter = jobs.threshold_counter_stream(spark, _stream(spark, log), new_run_dir(spark, "counter"))
    r = counter.totals().first()
    assert (r.total_messages, r.over_threshold) == (4, 1)


def test_replayed_batches_keep_one_row_per_key(spark):
    log = _write_log([[_msg("00:01:00"), _msg("00:02:00")], [_msg("00:20:00")]])
    out = new_run_dir(spark, "replay")
    jobs.tumbling_counts_stream(spark, _stream(spark, log), out, f"{out}/ck1")
    sink = jobs.tumbling_counts_stream(spark, _stream(spark, log), out, f"{out}/ck2")
    rows = sink.read().collect()
    assert len(rows) == len({(r.window_start, r.PULocationID) for r in rows})
    assert sorted(r.num_trips for r in rows) == [2]


def test_compaction_keeps_the_newest_row_of_each_key(spark):
    sink = KeyedTableSink(spark, new_run_dir(spark, "compacted"), ["window_start", "PULocationID"], jobs.TUMBLING_SCHEMA, compact_every=2)
    for batch_id, rows in enumerate([[(DAY, 1, 5), (DAY, 2, 7)], [(DAY, 1, 6)], [(DAY, 2, 8), (DAY, 3, 1)]]):
        sink(spark.createDataFrame(rows, jobs.TUMBLING_SCHEMA), batch_id)
    assert len(sink.written) < 3
    assert sorted((r.PULocationID, r.num_trips) for r in sink.read().collect()) == [(1, 6), (2, 8), (3, 1)]


def test_late_messages_are_counted_exactly(spark):
    log = _write_log([
        [_msg("00:01:00"), _msg("00:04:00")],
        [_msg("00:30:00")],
        [_msg("00:31:00")],
        [_msg("00:02:00")] * 40 + [_msg("00:03:00", pu=5)],
        [_msg("00:50:00")],
    ])
    report = jobs.late_drop_report(spark, _stream(spark, log), new_run_dir(spark, "late-report"))
    got = {(r.window_start.strftime("%H:%M"), r.PULocationID): (r.valid_messages, r.counted_messages, r.dropped_late) for r in report.collect()}
    assert got == {("00:00", 1): (42, 2, 40), ("00:00", 5): (1, 0, 1), ("00:30", 1): (2, 2, 0)}


def test_ride_table_holds_each_ride_once_over_batches_restarts_and_reruns(spark):
    first, second = _msg("00:01:00"), _msg("23:59:00", tip_amount=None)
    spaced = json.dumps(json.loads(first) | {"driver_note": "made up for this test"}, indent=1)
    log = _write_log([[first, first, "{broken"], [second, spaced], [first, _msg("00:01:00", pu=3)]])
    out = new_run_dir(spark, "rides")
    for run in range(2):  # the second run has a new checkpoint and reads the whole log again
        rides = jobs.ride_table_stream(spark, _stream(spark, log), out)
        assert sorted((r.PULocationID, r.tip_amount is None) for r in rides.read().collect()) == [(1, False), (1, True), (3, False)]
        fs.remove_own_dir(spark, f"{out}/_checkpoint")


def test_ride_table_equals_distinct_events_of_the_log(spark, sf001):
    stored = jobs.ride_stream_to_table(spark, sf001)
    events = source.valid_events(source.decode_messages(read_messages(spark, sf001)))
    expected = events.withColumnRenamed("event_time", "lpep_pickup_datetime").drop("msg_offset").distinct()
    assert stored.columns == expected.columns
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


# ---- brute force over the ride_messages table -----------------------------------------

_FORM = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _valid_events(spark, data_dir):
    """(order, event_time, PULocationID, tip) of valid messages, decoded in Python."""
    out = []
    rows = read_messages(spark, data_dir).orderBy("produced_at", "msg_offset").collect()
    for r in rows:
        try:
            obj = json.loads(r.value) if r.value is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        t = obj.get("lpep_pickup_datetime")
        if not isinstance(t, str) or not _FORM.match(t):
            continue
        try:
            et = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        pu = obj.get("PULocationID")
        pu = pu if isinstance(pu, int) and not isinstance(pu, bool) else None
        tip = obj.get("tip_amount")
        tip = float(tip) if isinstance(tip, (int, float)) and not isinstance(tip, bool) else None
        out.append((et, pu, tip, r.msg_offset))
    return out


def _window(et: dt.datetime, minutes: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    secs = int((et - epoch).total_seconds())
    return epoch + dt.timedelta(seconds=secs - secs % (minutes * 60))


@pytest.fixture(scope="module")
def events(spark, sf001):
    return _valid_events(spark, sf001)


def test_decode_matches_python_json(spark, sf001, events):
    decoded = jobs.decode_ride_messages(spark, sf001).collect()
    assert sorted(r.msg_offset for r in decoded) == sorted(e[3] for e in events)


def test_tumbling_counts_within_bounds(spark, sf001, events):
    delay = dt.timedelta(seconds=5)
    on_time, everything = Counter(), Counter()
    watermark = None
    for et, pu, _, _ in events:
        w = _window(et, 5)
        late = watermark is not None and w + dt.timedelta(minutes=5) <= watermark
        if pu is not None:
            everything[(w, pu)] += 1
            if not late:
                on_time[(w, pu)] += 1
        watermark = max(watermark, et - delay) if watermark else et - delay
    closed = {k for k in everything if k[0] + dt.timedelta(minutes=5) <= watermark}
    got = {(r.window_start.replace(tzinfo=None), r.PULocationID): r.num_trips
           for r in jobs.pickup_tumbling_counts(spark, sf001).collect()}
    for key in closed:
        if on_time[key]:
            assert key in got
    for key, n in got.items():
        assert key in closed
        assert on_time[key] <= n <= everything[key]


def test_hourly_tips_within_bounds(spark, sf001, events):
    sums = defaultdict(float)
    for et, _, tip, _ in events:
        if tip is not None:
            sums[_window(et, 60)] += tip
    got = {r.window_start.replace(tzinfo=None): r.total_tip for r in jobs.tip_tumbling_hourly(spark, sf001).collect()}
    assert got
    for w, total in got.items():
        assert total is None or total <= sums[w] + 1e-6


def _closed_watermark(events):
    return max(et for et, _, _, _ in events) - dt.timedelta(seconds=5)


def test_sessions_equal_brute_force(spark, sf001, events):
    gap = dt.timedelta(minutes=5)
    by_pu = defaultdict(list)
    for et, pu, _, _ in events:
        if pu is not None:
            by_pu[pu].append(et)
    expected = {}
    for pu, times in by_pu.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last > gap:
                expected[(start, pu)] = (last + gap, n)
                start, n = t, 0
            last = t
            n += 1
        expected[(start, pu)] = (last + gap, n)
    watermark = _closed_watermark(events)
    closed = {k: v for k, v in expected.items() if v[0] <= watermark}
    got = {(r.window_start.replace(tzinfo=None), r.PULocationID): (r.window_end.replace(tzinfo=None), r.num_trips)
           for r in jobs.pickup_session_streaks(spark, sf001).collect()}
    assert got == closed


def test_sliding_counts_equal_brute_force(spark, sf001, events):
    size, slide = dt.timedelta(hours=1), dt.timedelta(minutes=15)
    counts = Counter()
    for et, pu, _, _ in events:
        if pu is None:
            continue
        first = _window(et, 15)
        for k in range(4):
            start = first - k * slide
            if start <= et < start + size:
                counts[(start, pu)] += 1
    watermark = _closed_watermark(events)
    closed = {k: n for k, n in counts.items() if k[0] + size <= watermark}
    got = {(r.window_start.replace(tzinfo=None), r.PULocationID): r.num_trips
           for r in jobs.sliding_pickup_counts(spark, sf001).collect()}
    assert got == closed


def test_lateness_profile_equals_brute_force(spark, sf001):
    rows = read_messages(spark, sf001).collect()
    per_day = defaultdict(list)
    for r in rows:
        try:
            obj = json.loads(r.value) if r.value is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("lpep_pickup_datetime"), str):
            continue
        t = obj["lpep_pickup_datetime"]
        if not _FORM.match(t):
            continue
        try:
            et = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        produced = r.produced_at.replace(tzinfo=None) if r.produced_at.tzinfo else r.produced_at
        per_day[produced.date()].append((produced - et).total_seconds())
    got = {r.day: r for r in jobs.message_lateness_profile(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for day, late in per_day.items():
        r = got[day]
        assert r.messages == len(late)
        assert r.over_1_minute == sum(x > 60 for x in late) and r.over_1_hour == sum(x > 3600 for x in late)
        assert abs(r.max_lateness_seconds - max(late)) < 1e-6
        assert r.p99_lateness_seconds in late


def test_threshold_counter_totals_over_batches_and_restart(spark):
    log = _write_log([[_msg("00:00:01", trip_distance=6.0), _msg("00:00:02")], ["not json"],
                      [_msg("00:00:03", trip_distance=9.5)]])
    out = new_run_dir(spark, "counter-batches")
    jobs.threshold_counter_stream(spark, _stream(spark, log), out)
    counter = jobs.threshold_counter_stream(spark, _stream(spark, log), out)  # restart: nothing new
    r = counter.totals().first()
    assert (r.total_messages, r.over_threshold) == (3, 2)
    assert spark.read.parquet(counter.undecodable).count() == 1


def test_published_messages_round_trip(spark, sf001):
    from tests.conftest import assert_same_rows, duck_rows

    got = [tuple(r) for r in jobs.publish_ride_events(spark, sf001).collect()]
    _, expected = duck_rows(sf001, """
        SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
               TRY_CAST(ROUND(PULocationID) AS INTEGER), TRY_CAST(ROUND(DOLocationID) AS INTEGER),
               CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0.0 ELSE passenger_count END,
               trip_distance, tip_amount, total_amount
        FROM green_trips""")
    assert_same_rows(got, expected)


def test_a_stream_leaves_the_settings_of_its_session_alone(spark, sf001):
    out, key = new_run_dir(spark, "settings"), "spark.sql.shuffle.partitions"
    read_messages(spark, sf001).write.parquet(f"{out}/log")
    stream = spark.readStream.schema("value string").parquet(f"{out}/log").groupBy("value").count()
    seen, own = [], spark.conf.get(key)
    sink = lambda batch, _: seen.append((spark.conf.get(key), batch.sparkSession.conf.get(key), batch.count() > 0))
    run_available(stream, sink, f"{out}/checkpoint", mode="complete", state_partitions=3)
    assert set(seen) == {(own, "3", True)} and own != "3"


def test_all_cores_decode_the_messages_of_one_segment(spark):
    log = _write_log([[_msg("00:01:00", pu=i) for i in range(200)]])
    out, tasks = new_run_dir(spark, "decoding"), []
    batch_tasks = lambda batch, _: tasks.append((batch.rdd.getNumPartitions(), batch.count()))
    run_available(source.valid_events(source.decode_messages(_stream(spark, log))), batch_tasks, f"{out}/checkpoint")
    assert tasks == [(spark.sparkContext.defaultParallelism, 200)]


def test_a_filter_on_decoded_fields_parses_each_message_once(spark, sf001):
    events = source.valid_events(source.decode_messages(read_messages(spark, sf001)))
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("columnNameOfCorruptRecord") == 1
