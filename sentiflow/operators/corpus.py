"""Corpus projections, filters, profiles and term statistics.

All work is expressed with DataFrame operations. Aggregations combine
map-side before they shuffle, so a label or author holding a large share of
the rows does not overload one task; exact distinct counts go through a
(group, value) pre-aggregation that spreads on the value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow import settings as S
from sentiflow.functions.arrays import explode_rows
from sentiflow.functions.text import clean_text, tokenize

RAW_COLUMNS = ("_c0", "_c1", "_c2", "_c3", "_c4", "_c5")


def project_columns(df: DataFrame, columns: Sequence[str] = ("_c0", "_c5")) -> DataFrame:
    """Keep only the given columns (by default label and text)."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; others are kept unchanged."""
    return df.withColumnsRenamed(mapping)


def labelled_text(df: DataFrame, label_col: str = "_c0", text_col: str = "_c5") -> DataFrame:
    """Label and text of the raw corpus as ``score`` and ``tweet``."""
    return rename_columns(project_columns(df, (label_col, text_col)), {label_col: "score", text_col: "tweet"})


def filter_label(df: DataFrame, value: int, label_col: str = "score") -> DataFrame:
    """Rows of one class; null labels never match."""
    return df.where(F.col(label_col) == F.lit(value))


def drop_neutral(df: DataFrame, label_col: str = "score", neutral: int = S.NEUTRAL) -> DataFrame:
    """Remove neutral and unlabelled rows."""
    return df.where(F.col(label_col).isNotNull() & (F.col(label_col) != F.lit(neutral)))


def drop_nulls(
    df: DataFrame, columns: Sequence[str] = ("score", "tweet"), null_text: str = "null"
) -> DataFrame:
    """Treat the exact string ``null_text`` as missing, then drop incomplete rows."""
    string_cols = [f.name for f in df.schema.fields if f.name in columns and f.dataType.typeName() == "string"]
    replaced = df.select(
        *[
            F.when(F.col(c) == F.lit(null_text), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in string_cols
            else F.col(c)
            for c in df.columns
        ]
    )
    return replaced.na.drop(how="any", subset=list(columns))


def corpus_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns`` of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def label_counts(df: DataFrame, label_col: str = "_c0", out_label: str = "score") -> DataFrame:
    """Rows per label, null labels as their own group."""
    return df.groupBy(F.col(label_col).alias(out_label)).agg(F.count(F.lit(1)).alias("n"))


def null_profile(df: DataFrame) -> DataFrame:
    """One row with the number of nulls in each column (empty strings are values)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])


def clean_corpus(df: DataFrame, label_col: str = "_c0", text_col: str = "_c5") -> DataFrame:
    """``score`` and cleaned ``tweet`` for every corpus row (empty results kept)."""
    return df.select(F.col(label_col).alias("score"), clean_text(text_col).alias("tweet"))


def tokenize_corpus(df: DataFrame, label_col: str = "_c0", text_col: str = "_c5") -> DataFrame:
    """``score`` and ``words``: cleaned text lowercased and split on whitespace."""
    return df.select(F.col(label_col).alias("score"), tokenize(clean_text(text_col)).alias("words"))


def profile_corpus(df: DataFrame, label_col: str = "_c0",
                   cleaned_labels: Iterable[int] = (S.POSITIVE, S.NEGATIVE)) -> DataFrame:
    """Shape and label breakdown before and after cleaning, as (metric, score, value).

    Labels are counted in one aggregation; the other rows derive from those
    counts (cleaning keeps every row, and the projection keeps two columns).
    """
    spark = df.sparkSession
    counts = label_counts(df.select(label_col), label_col)
    rows = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("value")).select(
        F.lit("rows").alias("metric"), F.lit(None).cast("int").alias("score"), "value")
    columns = spark.createDataFrame([("columns", None, 2)], "metric string, score int, value long")
    labels = counts.select(F.lit("label").alias("metric"), "score", F.col("n").alias("value"))
    wanted = list(cleaned_labels)
    cleaned = (
        counts.where(F.col("score").isin(wanted))
        .unionByName(spark.createDataFrame([(x, 0) for x in wanted], "score int, n long"))
        .groupBy("score").agg(F.sum("n").cast("long").alias("value"))
        .select(F.lit("cleaned_label").alias("metric"), "score", "value")
    )
    return rows.unionByName(columns).unionByName(labels).unionByName(cleaned)


def explode_terms(tokens: DataFrame, words_col: str = "words", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence as ``term``."""
    return explode_rows(tokens, F.col(words_col), "term", tuple(keep))


def top_terms(tokens: DataFrame, k: int = 500, words_col: str = "words") -> DataFrame:
    """The ``k`` most frequent terms, ties by term in code-point order."""
    counts = explode_terms(tokens, words_col).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("term")).limit(k)


def label_term_counts(tokens: DataFrame, labels: Iterable[int] = (S.NEGATIVE, S.POSITIVE),
                      words_col: str = "words") -> DataFrame:
    """Per (score, term): occurrences and number of posts containing the term.

    Each post contributes one (term, 1, 0) entry per token and one (term, 0, 1)
    entry per distinct token, so a single explode and one aggregation on
    (score, term) give both figures in time linear in the post length.
    """
    rows = tokens.where(F.col("score").isin(list(labels)))
    words = F.col(words_col)
    entries = F.concat(
        F.transform(words, lambda t: F.struct(t.alias("term"), F.lit(1).alias("k"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(words), lambda t: F.struct(t.alias("term"), F.lit(0).alias("k"), F.lit(1).alias("d"))),
    )
    return (
        explode_rows(rows, entries, "p", ("score",))
        .groupBy("score", F.col("p.term").alias("term"))
        .agg(F.sum("p.k").cast("long").alias("n"), F.sum("p.d").cast("long").alias("n_posts"))
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Collapse rows identical in every column (nulls equal)."""
    return df.dropDuplicates()


def conflicting_ids(deduped: DataFrame, id_col: str = "_c1", label_col: str = "_c0") -> DataFrame:
    """Per id: distinct rows, sorted distinct labels, and whether labels conflict."""
    return (
        deduped.groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set(F.col(label_col))).alias("labels"),
        )
        .withColumn("conflict", F.size("labels") > 1)
    )


def handle_sentiment(df: DataFrame, handle_col: str = "_c4", label_col: str = "_c0") -> DataFrame:
    """Per author: labelled posts (0 or 4), positives and their share."""
    rows = df.where(F.col(label_col).isin(S.NEGATIVE, S.POSITIVE))
    return (
        rows.groupBy(F.col(handle_col).alias("handle"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(label_col) == S.POSITIVE).cast("long").alias("n_positive"),
        )
        .withColumn("share_positive", F.col("n_positive") / F.col("n"))
    )


_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_POSTED_PATTERN = r"\A([A-Za-z]{3}) ([A-Za-z]{3}) +(\d{1,2} \d{2}:\d{2}:\d{2}) ([A-Z]{3,5} \d{4})\z"


def posted_day(c: str = "_c2"):
    """UTC date of a posting time like 'Thu Dec 09 06:50:13 PST 2021'; else null."""
    text = F.col(c)

    def part(i: int):
        return F.regexp_extract(text, _POSTED_PATTERN, i)

    weekday_ok = F.array_contains(F.array(*[F.lit(d) for d in _WEEKDAYS]), F.initcap(part(1)))
    stamp = F.try_to_timestamp(
        F.concat_ws(" ", F.initcap(part(2)), part(3), part(4)), F.lit("MMM d HH:mm:ss zzz yyyy")
    )
    day = F.to_date(F.to_utc_timestamp(stamp, F.current_timezone()))
    return F.when(text.rlike(_POSTED_PATTERN) & weekday_ok, day)


def daily_labels(df: DataFrame, time_col: str = "_c2", label_col: str = "_c0") -> DataFrame:
    """Rows per (posting day, label); unparsable times give a null day."""
    return df.groupBy(posted_day(time_col).alias("day"), F.col(label_col).alias("score")).agg(
        F.count(F.lit(1)).alias("n")
    )
