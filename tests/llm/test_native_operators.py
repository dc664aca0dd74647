"""De-duplication, line removal, quality rules and mixing against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import duckdb

from sentiflow.llm import exact_dedup, host_quality, line_dedup, mixing
from sentiflow.llm.common import stored

BLANKS = " \t\n\x0b\f\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    by_text = {sha(t): ids for t, ids in groups.items()}
    for row in found:
        ids = by_text[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(by_text.keys())
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates_match_sql(spark, sf001):
    found = exact_dedup.document_copies(spark, sf001).toPandas()
    db = duckdb.connect()
    db.sql(f"create view documents as select * from '{sf001}/documents.parquet'")
    expected = db.sql(exact_dedup.DOCUMENT_COPIES_SQL).df()[list(found.columns)]
    order = lambda frame: sorted(map(tuple, frame.itertuples(index=False)))
    assert order(found) == order(expected)


def test_drop_exact_duplicates_keeps_one_row_of_each_text(docs, rows):
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [(r.text or "").translate(FOLD) for r in left.collect()]
    assert sorted(texts) == sorted({(r[1] or "").translate(FOLD) for r in rows})


def test_chunks_restore_the_text(docs):
    from pyspark.sql import functions as F

    chunks = F.regexp_extract_all("text", F.lit(exact_dedup.CHUNK), F.lit(0))
    unlike = docs.filter(F.array_join(chunks, "") != F.col("text"))
    assert unlike.count() == 0


def test_drop_common_lines(docs, rows):
    key = lambda line: line.strip(BLANKS).translate(FOLD)
    texts = {(i, t): (t or "").split("\n") for i, t, *_ in rows}
    n_docs = Counter(k for lines in texts.values() for k in {key(x) for x in lines} if k)
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = texts[(doc_id, text)]
        kept = [x for x in lines if n_docs[key(x)] < 10]
        expected[(doc_id, "\n".join(kept), len(lines), len(lines) - len(kept))] += 1
    assert max(n_docs.values()) >= 10
    assert Counter(map(tuple, line_dedup.drop_common_lines(docs).collect())) == expected


def test_drop_common_lines_in_a_document_of_many_lines(spark):
    rows = [(i, "\n".join(f"{n if n % 3 else 'same'} {i if n % 3 else n}" for n in range(700))) for i in range(3)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    for row in line_dedup.drop_common_lines(made, min_docs=3).collect():
        kept = [x for n, x in enumerate(rows[row.doc_id][1].split("\n")) if n % 3]
        assert row.text.split("\n") == kept
        assert row.n_dropped == 234


def plain_measures(text: str | None) -> tuple:
    w = words(text)
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(8)}
    filled = [x for x in (text or "").split("\n") if words(x)]
    return (
        len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(filled) - len(set(filled)), len(repeated),
    )


def test_judge_documents(docs, rows):
    plain = [(r[0], *(m := plain_measures(r[1])), m[0] < 20 or 100 * m[4] > 30 * m[0]) for r in rows]
    found = host_quality.judge_documents(docs).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter(plain)
    assert not any(r.kept for r in found if r.base_failed)


def test_hosts_that_mostly_fail_lose_all_documents(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(i, "short" if i % 10 else good, "spam.example") for i in range(100)]
    rows += [(1000 + i, good if i % 10 else "short", f"site{i % 7}.example") for i in range(200)]
    rows += [(5000, "short", "new.example"), (5001, good, "new.example"), (5002, good, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_quality.drop_low_quality(made).collect()}
    assert not any(i < 100 for i in kept)
    assert kept == {i for i, text, host in rows if i >= 1000 and text == good}


def test_low_quality_is_dropped_without_storing_texts(docs, rows, monkeypatch):
    made = []
    monkeypatch.setattr(host_quality, "stored", lambda df, label: made.append(stored(df, label)) or made[-1])
    kept = host_quality.drop_low_quality(docs)
    tables = [table.collect() for table in made]
    assert tables and not any("one two\nthree" in str(r) or "no id" in str(r) for t in tables for r in t)
    judged = Counter(r.doc_id for r in host_quality.judge_documents(docs).collect() if r.kept)
    assert kept.columns == docs.columns
    found = Counter(map(tuple, kept.collect()))
    assert found == Counter(r for r in rows if r[0] in judged) and found.total() == judged.total()


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, rest = {}, set(order), float(sum(sizes.values()))
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 3 * sizes[s]
            rest -= target[s]
        free -= over
    return target


def test_mix_documents(docs, rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words(text))
    found = mixing.mix_documents(docs).collect()
    assert len(found) == len(rows)
    expected = plain_targets(sizes)
    taken, longest = Counter(), Counter()
    for r in found:
        assert r.source_size == sizes[r.source]
        assert math.isclose(r.target, expected[r.source], rel_tol=1e-9, abs_tol=1e-6)
        assert 0 <= r.times <= 3
        taken[r.source] += r.times * r.size
        longest[r.source] = max(longest[r.source], r.size)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= longest[source]
    again = mixing.mix_documents(docs.repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_long_documents_do_not_keep_a_source_from_its_target(spark):
    sizes = [10] * 160 + [400, 1200]
    rows = [(f"a{s:02}", n) for s in range(20) for n in sizes] + [("b", 10)] * 2610
    rows = [(i, "word " * n, source) for i, (source, n) in enumerate(rows)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter()
    for r in mixing.mix_documents(made, weights=(1.0,) * 20 + (1000.0,)).collect():
        assert r.source == "b" or math.isclose(r.target, 590)
        taken[r.source] += r.times * r.size
    assert taken.pop("b") == 3 * 26_100
    assert len(taken) == 20 and all(abs(n - 590) <= 10 for n in taken.values())


def test_mix_prefers_documents_by_odds(spark):
    rows = [(i, "one two three", "a" if i < 2000 else "b", 9.0 if i % 2 else None) for i in range(4000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string, odds double")
    found = mixing.mix_documents(made, preference="odds").filter("source = 'a' and times = 1").collect()
    odd = sum(r.doc_id % 2 for r in found)
    assert abs(len(found) - 4000 / 3) <= 1
    assert odd / len(found) > 0.6


def test_take_mix_returns_documents_as_often_as_taken(docs):
    times = Counter()
    for r in mixing.mix_documents(docs).collect():
        times[r.doc_id] += r.times
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    assert Counter(r.doc_id for r in taken.collect()) == +times


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0
    assert line_dedup.drop_common_lines(no_docs).count() == 0
    assert host_quality.judge_documents(no_docs).count() == 0
    assert host_quality.drop_low_quality(no_docs).count() == 0
    assert mixing.mix_documents(no_docs).count() == 0
    assert mixing.take_mix(no_docs).count() == 0
