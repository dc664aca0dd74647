"""Streaming jobs on small files built by the tests: stream equals batch,
restarts deliver each line once, and failed store writes fall back."""

from __future__ import annotations

import datetime as dt
import os
import threading
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentiflow.operators.naive_bayes import train_naive_bayes
from sentiflow.schemas import FEED_LINES, RELAY_LINES
from sentiflow.sources.streams import table_file_stream, text_folder_stream
from sentiflow.streaming import jobs

# made-up relay texts: clearly positive, clearly negative, empty and unframed
TEXTS = [
    "0|~|0|~|0|~|0|~|0|~|love this great phone",
    "0|~|0|~|0|~|0|~|0|~|hate this awful bus",
    "0|~|0|~|0|~|0|~|0|~|",
    "not framed at all",
    "0|~|0|~|0|~|0|~|0|~|great|~|love",
    "0|~|0|~|0|~|0|~|0|~|awful awful hate",
]


def _write_chunks(spark, rows, schema, folder, per_file=2):
    """Write rows as several parquet files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i in range(0, len(rows), per_file):
        written = f"{folder}-chunk-{i:04d}"
        spark.createDataFrame(rows[i: i + per_file], schema).coalesce(1).write.parquet(written)
        for name in os.listdir(written):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"part-{i:04d}.parquet")
                os.rename(os.path.join(written, name), target)
                os.utime(target, (base + i, base + i))
    return folder


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    rows = [(4, ["love", "great", "phone"])] * 5 + [(0, ["hate", "awful", "bus"])] * 5
    model = train_naive_bayes(spark.createDataFrame(rows, "score int, words array<string>"),
                              recipe={"text": "clean_text", "tokens": "whitespace", "stem": False})
    path = str(tmp_path_factory.mktemp("model") / "nb")
    model.save(path)
    return path


@pytest.fixture()
def relay_dir(spark, tmp_path):
    rows = [(i, dt.datetime(2021, 12, 20, 21, 0, i), t) for i, t in enumerate(TEXTS)]
    return _write_chunks(spark, rows, RELAY_LINES, str(tmp_path / "relay"))


def test_stream_score_equals_batch(spark, tmp_path, relay_dir, model_path):
    from sentiflow.operators.naive_bayes import NaiveBayesModel

    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    got = jobs.score_relay_stream(spark, stream, model_path, str(tmp_path / "out"), str(tmp_path / "ck"))
    batch = jobs.score_text(jobs.decode_relay(spark.read.parquet(relay_dir)), NaiveBayesModel.load(spark, model_path))
    want = sorted((r.line_id, r.prediction, r.n_tokens) for r in batch.collect())
    assert sorted((r.line_id, r.prediction, r.n_tokens) for r in got.collect()) == want
    preds = {r.line_id: r.prediction for r in got.collect()}
    assert preds[0] == 4 and preds[1] == 0 and preds[5] == 0
    assert len(set(preds.values())) == 2


def test_live_text_is_scored_after_a_quiet_spell(spark, tmp_path, model_path):
    folder = tmp_path / "live"
    folder.mkdir()

    def arrive(name, text):
        (tmp_path / name).write_text(text + "\n")
        os.rename(tmp_path / name, folder / name)

    arrive("first.txt", TEXTS[0])
    later = threading.Timer(8, arrive, ("second.txt", TEXTS[1]))
    later.start()
    got = jobs.score_relay_stream(
        spark, spark.readStream.text(str(folder)), model_path, str(tmp_path / "out"),
        str(tmp_path / "ck"), batch_seconds=1, run_seconds=20,
    )
    later.join()
    assert {(r.text, r.prediction) for r in got.collect()} == {
        ("love this great phone", 4), ("hate this awful bus", 0)
    }


def test_restart_delivers_each_line_once(spark, tmp_path, relay_dir, model_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    jobs.score_relay_idempotent(spark, first, model_path, out, ck, stop_after_batches=1)
    partial = spark.read.parquet(out).count()
    assert 0 < partial < len(TEXTS)
    again = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    got = jobs.score_relay_idempotent(spark, again, model_path, out, ck)
    ids = [r.line_id for r in got.collect()]
    assert sorted(ids) == list(range(len(TEXTS)))
    preds = {r.line_id: r.prediction for r in got.collect()}
    assert preds[3] is None and preds[0] == 4


def test_capture_and_text_batches(spark, tmp_path, relay_dir):
    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    got = jobs.capture_lines(spark, stream, str(tmp_path / "cap"), str(tmp_path / "ck1"), batch_seconds=0.5)
    assert sorted(r.value for r in got.collect()) == sorted(TEXTS)
    assert len({r.batch_id for r in got.collect()}) > 1
    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    text = jobs.write_text_batches(spark, stream, str(tmp_path / "txt"), str(tmp_path / "ck2"))
    assert sorted(r.value for r in text.collect()) == sorted(TEXTS)


def test_fallback_writes_raw_and_scored_text(spark, tmp_path, relay_dir, model_path):
    store_root = str(tmp_path / "store")
    normal = jobs.json_store_writer(store_root)

    def flaky(docs, batch_id):
        if batch_id == 1:
            raise ConnectionError("store down (made up for the test)")
        normal(docs, batch_id)

    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    got = jobs.score_with_fallback(spark, stream, model_path, str(tmp_path / "run"), str(tmp_path / "ck"), flaky)
    rows = got.collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_id, set()).add(r.destination)
    assert set(by_line) == set(range(len(TEXTS)))
    for dests in by_line.values():
        assert dests == {"store"} or dests == {"raw", "out"}
    assert any(d == {"raw", "out"} for d in by_line.values())
    raw = {r.line for r in rows if r.destination == "raw"}
    assert raw <= set(TEXTS)
    for r in rows:
        if r.destination == "out" and r.line is not None:
            assert r.line.endswith("  SENTIMENT SCORE: 4.0") or r.line.endswith("  SENTIMENT SCORE: 0.0")


def test_prediction_and_hashtag_running_counts(spark, tmp_path, relay_dir, model_path):
    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    counts = jobs.prediction_counts(spark, stream, model_path, str(tmp_path / "c"), str(tmp_path / "ck"))
    assert sum(r.n for r in counts.collect()) == len(TEXTS)
    # made-up feed lines with hashtags and one redelivery
    posts = [
        (1, '{"post_id": 7, "text": "#Win a #win", "source": "<a>Chatter</a>", "place": {"country_code": "US"}}'),
        (2, '{"post_id": 8, "text": "#café time", "source": "<a>Chatter</a>", "place": {"country_code": "US"}}'),
        (3, '{"post_id": 7, "text": "#Win a #win", "source": "<a>Chatter</a>", "place": {"country_code": "US"}}'),
        (4, "not json"),
    ]
    rows = [(i, dt.datetime(2021, 12, 20, 20, 0, i), line) for i, line in posts]
    feed_dir = _write_chunks(spark, rows, FEED_LINES, str(tmp_path / "feed"), per_file=1)
    feed = table_file_stream(spark, feed_dir, FEED_LINES, max_files_per_trigger=1)
    tags = jobs.hashtag_counts(spark, feed, str(tmp_path / "t"), str(tmp_path / "ck2"))
    assert {r.tag: r.n for r in tags.collect()} == {"#win": 4, "#café": 1}
    feed = table_file_stream(spark, feed_dir, FEED_LINES, max_files_per_trigger=2)
    firsts = jobs.first_deliveries(spark, feed, str(tmp_path / "d"), str(tmp_path / "ck3"))
    assert sorted((r.post_id, r.line_id) for r in firsts.collect()) == [(7, 1), (8, 2)]


def test_text_folder_stream(spark, tmp_path):
    root = tmp_path / "folders"
    for folder, lines in {"out-1000": ["a,b", "a"], "out-3000": ["x,,x"], "raw-1000": []}.items():
        (root / folder).mkdir(parents=True)
        (root / folder / "part-00000").write_text("".join(line + "\n" for line in lines))
        (root / folder / "_SUCCESS").write_text("")
    stream = text_folder_stream(spark, str(root), max_files_per_trigger=1)
    counts = jobs.batch_piece_counts(spark, stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = {(r.folder, r.piece): r.n for r in counts.collect()}
    assert got == {("out-1000", "a"): 2, ("out-1000", "b"): 1, ("out-3000", "x"): 2, ("out-3000", ""): 1}


def _drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed batch so the restarted query replays it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batch_adds_no_lines(spark, tmp_path, relay_dir):
    out, ck = str(tmp_path / "txt"), str(tmp_path / "ck")
    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    jobs.write_text_batches(spark, stream, out, ck)
    _drop_last_commit(ck)
    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    again = jobs.write_text_batches(spark, stream, out, ck)
    assert sorted(r.value for r in again.collect()) == sorted(TEXTS)


def test_time_bound_stop_then_resume(spark, tmp_path, relay_dir):
    out, ck = str(tmp_path / "cap"), str(tmp_path / "ck")
    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    first = jobs.capture_lines(spark, stream, out, ck, batch_seconds=2.0, max_seconds=3.0)
    assert first.count() <= len(TEXTS)
    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    got = jobs.capture_lines(spark, stream, out, ck, batch_seconds=0.5)
    assert sorted(r.line_id for r in got.collect()) == list(range(len(TEXTS)))


def test_dedupe_across_restart(spark, tmp_path):
    # made-up feed lines: post 1 delivered again after the restart
    def line(post_id, text):
        return ('{"post_id": %d, "text": "%s", "source": "<a>Chatter</a>", '
                '"place": {"country_code": "US"}}' % (post_id, text))

    feed_dir = str(tmp_path / "feed")
    first = [(1, dt.datetime(2021, 12, 20, 20, 0, 1), line(1, "first")),
             (2, dt.datetime(2021, 12, 20, 20, 0, 2), line(2, "other"))]
    _write_chunks(spark, first, FEED_LINES, feed_dir, per_file=1)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feed = table_file_stream(spark, feed_dir, FEED_LINES, max_files_per_trigger=1)
    jobs.first_deliveries(spark, feed, out, ck)
    later = [(5, dt.datetime(2021, 12, 20, 20, 5, 0), line(1, "again")),
             (6, dt.datetime(2021, 12, 20, 20, 6, 0), line(3, "new"))]
    more = str(tmp_path / "more")
    _write_chunks(spark, later, FEED_LINES, more, per_file=1)
    for name in os.listdir(more):
        if name.endswith(".parquet"):
            target = os.path.join(feed_dir, "late-" + name)
            os.rename(os.path.join(more, name), target)
            os.utime(target, None)
    feed = table_file_stream(spark, feed_dir, FEED_LINES, max_files_per_trigger=1)
    got = jobs.first_deliveries(spark, feed, out, ck)
    assert sorted((r.post_id, r.line_id, r.text) for r in got.collect()) == [
        (1, 1, "first"), (2, 2, "other"), (3, 6, "new")]


def test_cap_stream_counts_across_batches(spark, tmp_path, relay_dir):
    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    got = jobs.cap_stream(spark, stream, 3, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(r.line_id for r in got.collect()) == [0, 1, 2]


def test_cap_stream_keeps_the_smallest_ids_of_a_batch(spark, tmp_path):
    low = spark.range(0, 10).select(F.col("id").alias("line_id"))
    low.coalesce(1).write.parquet(str(tmp_path / "in"))
    spark.range(10, 50_000).select(F.col("id").alias("line_id")).coalesce(1).write.mode("append").parquet(
        str(tmp_path / "in")
    )
    stream = table_file_stream(spark, str(tmp_path / "in"), low.schema)
    got = jobs.cap_stream(spark, stream, 5, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(r.line_id for r in got.collect()) == [0, 1, 2, 3, 4]


def test_read_batch_folders(spark, tmp_path):
    from sentiflow.operators.batches import batch_gap_report, compact_batches
    from sentiflow.sources.streams import read_batch_folders

    root = tmp_path / "folders"
    layout = {
        "out-1000": {"part-00000": "a  SENTIMENT SCORE: 4.0\nb  SENTIMENT SCORE: 0.0\n", "_SUCCESS": ""},
        "out-3000": {"_SUCCESS": ""},
        "out-5000": {"part-00000": "c  SENTIMENT SCORE: 4.0\n", "part-00001": "d  SENTIMENT SCORE: 0.0\n"},
        "raw-1000": {"part-00000": "0|~|0|~|0|~|0|~|0|~|a\n"},
    }
    for folder, files in layout.items():
        (root / folder).mkdir(parents=True)
        for name, body in files.items():
            (root / folder / name).write_text(body)
    df = read_batch_folders(spark, str(root))
    got = sorted((r.folder, r.file_name, r.line_no, r.line) for r in df.collect())
    assert got == [
        ("out-1000", "part-00000", 0, "a  SENTIMENT SCORE: 4.0"),
        ("out-1000", "part-00000", 1, "b  SENTIMENT SCORE: 0.0"),
        ("out-5000", "part-00000", 0, "c  SENTIMENT SCORE: 4.0"),
        ("out-5000", "part-00001", 0, "d  SENTIMENT SCORE: 0.0"),
        ("raw-1000", "part-00000", 0, "0|~|0|~|0|~|0|~|0|~|a"),
    ]
    merged = [r.line for r in compact_batches(df, 1000, 5000, 2000).collect()]
    assert merged == ["a  SENTIMENT SCORE: 4.0", "b  SENTIMENT SCORE: 0.0", "c  SENTIMENT SCORE: 4.0", "d  SENTIMENT SCORE: 0.0"]
    gaps = {r.batch_ms: r.status for r in batch_gap_report(df, 1000, 7000, 2000).collect()}
    assert gaps == {1000: "data", 3000: "missing", 5000: "data", 7000: "missing"}


def test_event_time_windows_count_late_posts(spark, tmp_path):
    # made-up feed lines: two clients, one post arriving hours late
    def line(post_id, minute, client):
        return ('{"post_id": %d, "created_at": "2021-12-20T20:%02d:30.000Z", "text": "hi", '
                '"source": "<a>%s</a>", "place": {"country_code": "US"}}' % (post_id, minute, client))

    rows = [
        (1, dt.datetime(2021, 12, 20, 20, 1), line(1, 1, "Chatter")),
        (2, dt.datetime(2021, 12, 20, 20, 7), line(2, 7, "Chatter")),
        (3, dt.datetime(2021, 12, 20, 20, 8), line(3, 2, "Natter")),
        (4, dt.datetime(2021, 12, 20, 20, 9), line(4, 3, "Chatter")),
        (5, dt.datetime(2021, 12, 20, 23, 1), line(5, 1, "Chatter").replace("T20:", "T23:")),
        (6, dt.datetime(2021, 12, 20, 23, 9), line(6, 4, "Natter")),
    ]
    feed_dir = _write_chunks(spark, rows, FEED_LINES, str(tmp_path / "feed"), per_file=1)
    feed = table_file_stream(spark, feed_dir, FEED_LINES, max_files_per_trigger=1)
    got = jobs.post_windows(spark, feed, str(tmp_path / "w"), str(tmp_path / "ck"))
    counts = {(r.window_start.hour, r.window_start.minute, r.client): r.n for r in got.collect()}
    assert counts == {
        (20, 0, "Chatter"): 2, (20, 5, "Chatter"): 1, (20, 0, "Natter"): 2, (23, 0, "Chatter"): 1
    }


def test_one_micro_batch_yields_both_labels(spark, tmp_path, model_path):
    rows = [(i, dt.datetime(2021, 12, 20, 21, 0, i), t) for i, t in enumerate(TEXTS)]
    single = _write_chunks(spark, rows, RELAY_LINES, str(tmp_path / "one"), per_file=len(rows))
    stream = table_file_stream(spark, single, RELAY_LINES)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    got = jobs.score_relay_idempotent(spark, stream, model_path, out, ck)
    batches = {r.batch_id for r in jobs.read_batches(spark, out).collect()}
    assert batches == {0}
    assert {r.prediction for r in got.collect() if r.prediction is not None} == {0, 4}


def test_socket_source_declares_lines_without_connecting(spark):
    from sentiflow.sources.streams import socket_lines

    lines = socket_lines(spark, "localhost", 5555)
    assert lines.isStreaming and lines.columns == ["value"]


def test_console_preview_runs(spark, tmp_path, relay_dir):
    stream = table_file_stream(spark, relay_dir, RELAY_LINES, max_files_per_trigger=1)
    query = jobs.console_preview(stream.select("value"), 2, str(tmp_path / "ck"))
    try:
        query.processAllAvailable()
        assert query.lastProgress is not None
    finally:
        query.stop()


def test_lines_without_ids_are_captured_once_each(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "1.txt").write_text("b\na\na\n")
    target = (str(tmp_path / "out"), str(tmp_path / "ck"))
    for arrived in ([], ["c"]):
        if arrived:
            (tmp_path / "lines" / "2.txt").write_text("c\n")
        stream = spark.readStream.text(str(tmp_path / "lines"))
        got = jobs.capture_lines(spark, stream, *target, batch_seconds=0.5)
        assert got.columns == ["value", "batch_id"]
        assert sorted(r.value for r in got.collect()) == ["a", "a", "b", *arrived]


def test_earliest_line_of_each_post_is_all_that_a_task_passes_on():
    n = jobs.GATHERED
    posts = [None if i % 5 == 0 else i % 5 for i in range(3 * n)]
    batch = pa.record_batch({"post_id": pa.array(posts, pa.int64()), "line_id": pa.array(range(3 * n, 0, -1), pa.int64())})
    parts = (batch.slice(i, 10_000) for i in range(0, 3 * n, 10_000))
    got = pa.Table.from_batches(jobs._earliest_of_partition(parts)).to_pylist()
    assert {(r["post_id"], r["line_id"]) for r in got} == {(4, 1), (3, 2), (2, 3), (1, 4), (None, 5)}
    assert len(got) == 5


def test_first_deliveries_within_a_batch_and_without_ids(spark, tmp_path):
    # made-up feed lines: every post comes three times, some have no id
    line = '{"post_id": %s, "text": "t%d", "source": "<a>Chatter</a>", "place": {"country_code": "US"}}'
    day = dt.datetime(2021, 12, 20)
    rows = [(i, day, line % ("null" if i % 20 == 0 else i % 20, i)) for i in reversed(range(60))]
    feed_dir = _write_chunks(spark, rows, FEED_LINES, str(tmp_path / "feed"), per_file=15)
    feed = table_file_stream(spark, feed_dir, FEED_LINES, max_files_per_trigger=4)
    got = jobs.first_deliveries(spark, feed, str(tmp_path / "out"), str(tmp_path / "ck")).collect()
    assert sorted((r.line_id, r.post_id, r.text) for r in got) == [(i, i or None, f"t{i}") for i in range(20)]


def test_live_scoring_keeps_only_the_columns_it_writes(spark, tmp_path, model_path, monkeypatch):
    # made-up feed lines
    line = '{"post_id": 1, "text": "good day", "source": "<a>Chatter for iPhone</a>", "place": {"country_code": "US"}}'
    rows = [(1, dt.datetime(2021, 12, 20), line), (2, dt.datetime(2021, 12, 20), "not json")]
    feed_dir = _write_chunks(spark, rows, FEED_LINES, str(tmp_path / "feed"), per_file=2)
    kept, persist = [], type(spark.range(0)).persist

    def noted(df, *args):
        kept.append(set(df.columns))
        return persist(df, *args)

    monkeypatch.setattr(type(spark.range(0)), "persist", noted)
    feed = table_file_stream(spark, feed_dir, FEED_LINES)
    root = jobs.score_feed(spark, feed, model_path, str(tmp_path / "root"), str(tmp_path / "ck"))
    assert [r.line_id for r in jobs.stored_documents(spark, root).collect()] == [1]
    assert kept == [{"line_id", "received_at", "line", "status", "reason", "post_id", "text"}]
