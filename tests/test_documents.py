"""Result documents: append, merge, attach and render, against plain Python."""

from __future__ import annotations

from compare import canon
from sentiflow import session
from sentiflow.plans import document_jobs as dj
from sentiflow.sinks import documents as store
from sentiflow.sources import feed as SF


def test_append_documents_round_trip_and_doubling(spark, odd):
    docs = spark.read.parquet(f"{odd}/result_docs.parquet")
    want = sorted(canon(r.asDict()) for r in docs.collect())
    assert sorted(canon(r.asDict()) for r in dj.append_documents(spark, odd).collect()) == want
    location = session.new_run_folder(spark, "collection-test")
    store.append_documents(docs, location)
    store.append_documents(docs, location)
    twice = sorted(canon(r.asDict()) for r in store.read_documents(spark, location).collect())
    assert twice == sorted(want + want)


def test_attach_scores(spark, odd):
    feed = spark.read.parquet(f"{odd}/feed_lines.parquet")
    posts = SF.ingest_json_posts(feed).collect()
    first = {}
    for p in posts:
        if p.post_id not in first or p.line_id < first[p.post_id].line_id:
            first[p.post_id] = p
    current = {}
    for d in spark.read.parquet(f"{odd}/result_docs.parquet").collect():
        key = (d.scored_at, d.doc_id)
        if d.post_id not in current or key > current[d.post_id][0]:
            current[d.post_id] = (key, d)
    want = {}
    for post_id, p in first.items():
        doc = current.get(post_id, (None, None))[1]
        pred = doc.result.prediction if doc is not None and doc.result is not None else None
        want[post_id] = (p.text, pred)
    got = {r.post_id: (r.text, r.prediction) for r in dj.attach_scores(spark, odd).collect()}
    assert got == want


def test_merge_is_idempotent_and_order_free(spark, odd):
    docs = spark.read.parquet(f"{odd}/result_docs.parquet")
    half_a = docs.where("doc_id % 2 = 0")
    half_b = docs.where("doc_id % 2 = 1")
    one = session.new_run_folder(spark, "merge-a")
    store.merge_documents(spark, one, docs)
    two = session.new_run_folder(spark, "merge-b")
    store.merge_documents(spark, two, half_b)
    store.merge_documents(spark, two, half_a)
    store.merge_documents(spark, two, docs)
    a = sorted(canon(r.asDict()) for r in store.current_view(spark, one).collect())
    b = sorted(canon(r.asDict()) for r in store.current_view(spark, two).collect())
    assert a == b
    assert sum(r.n_copies for r in store.current_view(spark, one).collect()) == docs.count()


DOC = "doc_id long, post_id long, original string, result struct<words:array<string>,prediction:int>, scored_at timestamp"


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, odd):
    target = session.new_run_folder(spark, "store-test")
    store.merge_documents(spark, target, spark.read.parquet(f"{odd}/result_docs.parquet"))
    before = store._buckets(spark, target)
    rows = [(None, 77, "from the feed", (["feed"], 4), None, 5), (None, 77, "older line", ([], 0), None, 3)]
    new = spark.createDataFrame(rows, f"{DOC}, line_id long")
    for _ in range(2):
        store.merge_documents(spark, target, new)
        after = store._buckets(spark, target)
        assert sum(after[b] != before.get(b) for b in after) == 1
        found = store.current_view(spark, target).where("post_id = 77").collect()
        assert [(r.original, r.line_id, r.n_copies) for r in found] == [("from the feed", 5, 2)]
    assert store.merge_documents(spark, target, new.limit(0)) == 2


def test_readers_ignore_unfinished_versions(spark, odd):
    target = session.new_run_folder(spark, "store-test")
    docs = spark.read.parquet(f"{odd}/result_docs.parquet")
    store.merge_documents(spark, target, docs)
    want = store.current_view(spark, target).count()
    unfinished = spark.createDataFrame([(0, "nowhere")], "bucket int, folder string").write
    unfinished.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/versions/1")
    assert store.current_view(spark, target).count() == want


def test_rescoring_twice_changes_nothing(spark, sf001):
    target = session.new_run_folder(spark, "store-test")
    stored = {r.post_id: r for r in dj.upsert_result_documents(spark, sf001, target).collect()}
    first = dj.rescore_store(spark, sf001, target).collect()
    version = store._latest_version(spark, target)
    again = dj.rescore_store(spark, sf001, target).collect()
    assert store._latest_version(spark, target) == version
    assert {r.post_id for r in first} == stored.keys() and any(r.changed for r in first)
    assert not any(r.changed for r in again)
    results = {r.post_id: r.result for r in first}
    assert {r.post_id: r.result for r in again} == results
    assert {r.post_id: r.result for r in store.current_view(spark, target).collect()} == results
    for r in first:
        old = stored[r.post_id]
        assert r.old_prediction == (old.result.prediction if old.result else None)
        if old.original is None:
            assert r.result == old.result


def test_rows_are_computed_once_when_written_in_buckets(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    posts = spark.range(1_000).withColumnRenamed("id", "post_id").mapInArrow(noted, "post_id long")
    store._write_buckets(posts, str(tmp_path / "docs"))
    assert computed.value == 1_000
    got = spark.read.parquet(str(tmp_path / "docs"))
    assert sorted(r.post_id for r in got.collect()) == list(range(1_000))
    assert got.select("bucket").distinct().count() == store.BUCKETS
