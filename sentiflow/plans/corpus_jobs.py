"""Jobs over the raw labelled corpus (``corpus_raw``).

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns its result as a DataFrame. Reference SQL for DuckDB
sits beside a job where SQL can state its result exactly; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow import settings as S
from sentiflow.functions import stemming
from sentiflow.functions import text as X
from sentiflow.operators import corpus as C
from sentiflow.operators import sketches
from sentiflow.sinks import files as sinks
from sentiflow.sources.csv import read_raw_csv
from sentiflow.sources.tables import read_spread, read_table, spread


def raw_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_raw")


def corpus_for_text_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw corpus spread over the cluster for cleaning and stemming."""
    return read_spread(spark, tables_dir, "corpus_raw")


# -- projections and filters ----------------------------------------------

PROJECT_COLUMNS_SQL = "SELECT _c0, _c5 FROM corpus_raw"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and text fields of the raw corpus, every row kept."""
    return C.project_columns(raw_corpus(spark, tables_dir))


RENAME_COLUMNS_SQL = "SELECT _c0 AS score, _c5 AS tweet FROM corpus_raw"


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and text of the raw corpus as ``score`` and ``tweet``."""
    return C.labelled_text(raw_corpus(spark, tables_dir))


FILTER_LABEL_SQL = "SELECT _c0 AS score, _c5 AS tweet FROM corpus_raw WHERE _c0 = 4"


def filter_label(spark: SparkSession, tables_dir: str, value: int = S.POSITIVE) -> DataFrame:
    """Corpus rows of one class (positive by default)."""
    return C.filter_label(C.labelled_text(raw_corpus(spark, tables_dir)), value)


DROP_NULLS_SQL = """
SELECT _c0 AS score, _c5 AS tweet FROM corpus_raw
WHERE _c0 IS NOT NULL AND _c5 IS NOT NULL AND _c5 <> 'null'
"""


def drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled text without missing label or text ('null' counts as missing)."""
    return C.drop_nulls(C.labelled_text(raw_corpus(spark, tables_dir)))


# -- profiles ----------------------------------------------------------------

CORPUS_SHAPE_SQL = "SELECT count(*)::BIGINT AS n_rows, 6::INTEGER AS n_columns FROM corpus_raw"


def corpus_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the raw corpus."""
    return C.corpus_shape(raw_corpus(spark, tables_dir))


LABEL_COUNTS_SQL = "SELECT _c0 AS score, count(*)::BIGINT AS n FROM corpus_raw GROUP BY _c0"


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label, null labels as their own group."""
    return C.label_counts(raw_corpus(spark, tables_dir))


NULL_PROFILE_SQL = """
SELECT count_if(_c0 IS NULL)::BIGINT AS _c0, count_if(_c1 IS NULL)::BIGINT AS _c1,
       count_if(_c2 IS NULL)::BIGINT AS _c2, count_if(_c3 IS NULL)::BIGINT AS _c3,
       count_if(_c4 IS NULL)::BIGINT AS _c4, count_if(_c5 IS NULL)::BIGINT AS _c5
FROM corpus_raw
"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the raw corpus."""
    return C.null_profile(raw_corpus(spark, tables_dir))


PROFILE_CORPUS_SQL = """
SELECT 'rows' AS metric, NULL::INTEGER AS score, count(*)::BIGINT AS value FROM corpus_raw
UNION ALL SELECT 'columns', NULL::INTEGER, 2::BIGINT
UNION ALL SELECT 'label', _c0, count(*)::BIGINT FROM corpus_raw GROUP BY _c0
UNION ALL SELECT 'cleaned_label', l.score, count(c._c0)::BIGINT
  FROM (VALUES (4), (0)) AS l(score) LEFT JOIN corpus_raw c ON c._c0 = l.score
  GROUP BY l.score
"""


def profile_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and label breakdown before and after cleaning."""
    return C.profile_corpus(raw_corpus(spark, tables_dir))


# -- cleaning steps ------------------------------------------------------------


def _text_step(spark: SparkSession, tables_dir: str, step) -> DataFrame:
    df = raw_corpus(spark, tables_dir)
    return df.select(F.col("_c1").alias("post_ref"), step(F.col("_c5")).alias("text"))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without web addresses."""
    return _text_step(spark, tables_dir, X.strip_urls)


STRIP_MENTIONS_SQL = """
SELECT _c1 AS post_ref, regexp_replace(_c5, '@[A-Za-z0-9_]+', '', 'g') AS text FROM corpus_raw
"""


def strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without @-mentions."""
    return _text_step(spark, tables_dir, X.strip_mentions)


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text in full Unicode lowercase."""
    return _text_step(spark, tables_dir, X.lowercase)


def drop_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without the 28 stop words, rejoined with single spaces."""
    return _text_step(spark, tables_dir, X.drop_stopwords)


STRIP_PUNCTUATION_SQL = """
SELECT _c1 AS post_ref, regexp_replace(_c5, '[!-/:-@\\[-`{-~]', '', 'g') AS text FROM corpus_raw
"""


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without ASCII punctuation."""
    return _text_step(spark, tables_dir, X.strip_punctuation)


STRIP_DIGITS_SQL = """
SELECT _c1 AS post_ref, regexp_replace(_c5, '[0-9]+', '', 'g') AS text FROM corpus_raw
"""


def strip_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without ASCII digits."""
    return _text_step(spark, tables_dir, X.strip_digits)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and fully cleaned text of every corpus row."""
    return C.clean_corpus(corpus_for_text_work(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and token list of the cleaned text of every corpus row."""
    return C.tokenize_corpus(corpus_for_text_work(spark, tables_dir))


def stem_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and Porter-stemmed token list of every corpus row."""
    tokens = C.tokenize_corpus(corpus_for_text_work(spark, tables_dir))
    return tokens.select("score", stemming.stem_tokens("words").alias("words"))


# -- term statistics -------------------------------------------------------------


def top_terms(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """The 500 most frequent cleaned terms: the data behind a word cloud."""
    return C.top_terms(C.tokenize_corpus(corpus_for_text_work(spark, tables_dir)), k)


def label_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and posts per term for negative and positive posts."""
    return C.label_term_counts(C.tokenize_corpus(corpus_for_text_work(spark, tables_dir)))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent cleaned terms estimated with bounded summaries per partition."""
    return sketches.approx_top_terms(C.tokenize_corpus(corpus_for_text_work(spark, tables_dir)))


def token_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post length in tokens."""
    tokens = C.tokenize_corpus(corpus_for_text_work(spark, tables_dir))
    rows = tokens.where(
        F.col("words").isNotNull() & F.col("score").isin(S.NEGATIVE, S.NEUTRAL, S.POSITIVE)
    ).select("score", F.size("words").alias("length"))
    return sketches.length_quantiles(rows, "score", "length")


def approx_distinct_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per label (exact for small counts)."""
    est = sketches.approx_distinct_per_group(raw_corpus(spark, tables_dir), "_c0", "_c4")
    return est.select(
        F.col("g").cast("int").alias("score"), "n_rows", F.col("n_distinct").alias("n_handles")
    )


HANDLE_SENTIMENT_SQL = """
SELECT _c4 AS handle, count(*)::BIGINT AS n, count_if(_c0 = 4)::BIGINT AS n_positive,
       count_if(_c0 = 4)::DOUBLE / count(*) AS share_positive
FROM corpus_raw WHERE _c0 IN (0, 4) GROUP BY _c4
"""


def handle_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: labelled posts and the share that is positive."""
    return C.handle_sentiment(raw_corpus(spark, tables_dir))


CORPUS_DAILY_LABELS_SQL = """
SELECT CAST(try_strptime(_c2, '%a %b %d %H:%M:%S UTC %Y') AS DATE) AS day,
       _c0 AS score, count(*)::BIGINT AS n
FROM corpus_raw GROUP BY 1, 2
"""


def corpus_daily_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per posting day (UTC) and label."""
    return C.daily_labels(raw_corpus(spark, tables_dir))


# -- de-duplication ---------------------------------------------------------------

DEDUPE_CORPUS_SQL = """
SELECT _c1, count(*)::BIGINT AS n_rows,
       coalesce(list_sort(list_distinct(list(_c0) FILTER (WHERE _c0 IS NOT NULL))), []::INTEGER[]) AS labels,
       coalesce(len(list_distinct(list(_c0) FILTER (WHERE _c0 IS NOT NULL))), 0) > 1 AS conflict
FROM (SELECT DISTINCT * FROM corpus_raw) GROUP BY _c1
"""


def dedupe_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated corpus lines, store the result, and report post ids
    that carry conflicting labels."""
    deduped = C.dedupe_rows(raw_corpus(spark, tables_dir))
    target = session.new_run_folder(spark, "deduped_corpus")
    deduped.write.parquet(target)
    return C.conflicting_ids(spark.read.parquet(target))


# -- corpus files ------------------------------------------------------------------


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as headerless CSV into a new folder and read it back."""
    target = session.new_run_folder(spark, "corpus_csv")
    sinks.write_csv(raw_corpus(spark, tables_dir), target)
    return read_raw_csv(spark, target)


def prepared_rows(df: DataFrame, stem: bool = True) -> DataFrame:
    """Raw corpus rows as (post_ref, score, words): cleaned, tokenized and,
    unless ``stem`` is off, Porter-stemmed. Every row is kept."""
    words = X.clean_tokens(F.col("_c5"))
    if stem:
        words = stemming.stem_tokens(words)
    return df.select(
        F.col("_c1").alias("post_ref"), F.col("_c0").alias("score"), words.alias("words")
    )


def write_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the unstemmed prepared corpus as Parquet plus a CSV copy with the
    token list as JSON text; return the Parquet table read back."""
    rows = prepared_rows(corpus_for_text_work(spark, tables_dir), stem=False)
    run = session.new_run_folder(spark, "prepared")
    sinks.write_prepared(rows, f"{run}/table", f"{run}/csv")
    return spark.read.parquet(f"{run}/table")


def store_prepared(raw: DataFrame, target: str) -> DataFrame:
    """Write the stemmed prepared corpus of ``raw`` to ``target`` as Parquet,
    read it back and check that no row was lost or added."""
    prepared_rows(spread(raw)).write.parquet(target)
    stored = raw.sparkSession.read.parquet(target)
    n_in, n_out = raw.count(), stored.count()
    if n_in != n_out:
        raise RuntimeError(f"prepared corpus has {n_out} rows for {n_in} input rows")
    return stored


def prepare_corpus_csv(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Prepare a headerless CSV corpus (declared six-field schema) into a
    stemmed Parquet table at ``target``; returns the stored table."""
    return store_prepared(read_raw_csv(spark, csv_path), target)


def prepare_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the raw corpus into a stemmed training corpus stored as a table.

    One lazy plan from scan to Parquet with no shuffle: cleaning runs in the
    JVM and only stemming uses an Arrow-batched Python UDF. The stored table is
    read back, and its row count must match the input's.
    """
    target = session.new_run_folder(spark, "prepared_corpus")
    return store_prepared(raw_corpus(spark, tables_dir), target)


def period_terms(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """The most frequent terms of every week and month, from stored daily summaries."""
    summaries = summaries or session.new_run_folder(spark, "daily_terms")
    posts = corpus_for_text_work(spark, tables_dir)
    sketches.store_daily_terms(posts.select(C.posted_day().alias("day"), X.clean_tokens("_c5").alias("words")), summaries)
    daily = spark.read.parquet(summaries)
    return sketches.period_terms(daily.withColumn("day", F.col("day").cast("date")))
