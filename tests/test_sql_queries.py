"""Jobs compared with their reference SQL in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import duck, rows_of, sql_rows
from sentiflow.plans import batch_jobs as bj
from sentiflow.plans import corpus_jobs as cj
from sentiflow.plans import document_jobs as dj
from sentiflow.plans import feed_jobs as fj
from sentiflow.plans import model_jobs as mj

PAIRS = [
    (cj.project_columns, cj.PROJECT_COLUMNS_SQL),
    (cj.rename_columns, cj.RENAME_COLUMNS_SQL),
    (cj.filter_label, cj.FILTER_LABEL_SQL),
    (cj.drop_nulls, cj.DROP_NULLS_SQL),
    (cj.corpus_shape, cj.CORPUS_SHAPE_SQL),
    (cj.label_counts, cj.LABEL_COUNTS_SQL),
    (cj.null_profile, cj.NULL_PROFILE_SQL),
    (cj.profile_corpus, cj.PROFILE_CORPUS_SQL),
    (cj.strip_mentions, cj.STRIP_MENTIONS_SQL),
    (cj.strip_punctuation, cj.STRIP_PUNCTUATION_SQL),
    (cj.strip_digits, cj.STRIP_DIGITS_SQL),
    (cj.handle_sentiment, cj.HANDLE_SENTIMENT_SQL),
    (cj.corpus_daily_labels, cj.CORPUS_DAILY_LABELS_SQL),
    (cj.dedupe_corpus, cj.DEDUPE_CORPUS_SQL),
    (mj.drop_neutral, mj.DROP_NEUTRAL_SQL),
    (mj.decode_labels, mj.DECODE_LABELS_SQL),
    (fj.preview, fj.PREVIEW_SQL),
    (fj.frame_lines, fj.FRAME_LINES_SQL),
    (fj.explode_words, fj.EXPLODE_WORDS_SQL),
    (dj.annotate_score, dj.ANNOTATE_SCORE_SQL),
    (dj.upsert_result_documents, dj.UPSERT_RESULT_DOCUMENTS_SQL),
    (bj.compact_batches, bj.COMPACT_BATCHES_SQL),
    (bj.batch_gap_report, bj.BATCH_GAP_REPORT_SQL),
    (bj.prediction_counts_by_batch, bj.PREDICTION_COUNTS_BY_BATCH_SQL),
    (bj.split_fields, bj.SPLIT_FIELDS_SQL),
    (mj.term_polarity, mj.TERM_POLARITY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_job_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    df = job(spark, tables)
    assert rows_of(df) == sql_rows(duck(tables), sql, df.columns)
