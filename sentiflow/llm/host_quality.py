"""Quality rules for documents and for the hosts they come from.

Each document is measured and held to two base rules. The failures are then
counted per host, each host's failure rate is shrunk towards the corpus with a
beta prior fitted to all hosts, and documents of hosts that mostly fail are
rejected as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.common import BLANKS, WORD, let, read_documents, same, stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# A host is rejected when more than this share of its documents fails.
MAX_HOST_FAILURES = 0.5

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text.

    Window hashes are computed once; only texts in which one recurs sort them by
    (hash, position) to find the recurring positions, then sort those and add up
    how far each window reaches beyond the one before it.
    """
    n_windows = F.size(words) - (WINDOW - 1)
    hashes = F.transform(
        F.sequence(F.lit(1), n_windows), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    )

    def recurring(placed: Column) -> Column:
        def has_twin(x: Column, i: Column) -> Column:
            before = F.get(placed, i - 1)["h"]
            after = F.get(placed, i + 1)["h"]
            return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(
                after == x["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(placed, has_twin), lambda x: x["p"]))

    def reach(starts: Column) -> Column:
        return F.aggregate(
            F.transform(
                starts,
                lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))),
            ),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(placed, lambda s: let(recurring(s), reach))
        )

    return F.when(n_windows < 2, F.lit(0).cast("long")).otherwise(let(hashes, covered))


def measures(text: Column) -> Column:
    """The metrics of a text as one struct; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words``.
    """
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x)))
            .cast("long")
            .alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), measured)


def base_failed(found: Column) -> Column:
    """Too short, or too much of it repeats itself."""
    return (found["n_words"] < MIN_WORDS) | (
        100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
    )


def host_verdicts(judged: DataFrame) -> DataFrame:
    """``host``, ``n_docs``, ``n_failed``, ``failure_rate`` (shrunk) and
    ``host_kept`` from rows of ``host`` and ``failed``.

    The prior is the beta distribution whose mean and variance are those of the
    host rates, less the variance that drawing a host's documents adds. Where
    hosts do not differ by more than that, each gets the common rate. Documents
    without a host share nothing, so they form no host.
    """
    hosts = stored(
        judged.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("failed").alias("n_failed")),
        "host-failures",
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.select(
        F.coalesce(F.avg(rate), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("var"),
        F.coalesce(F.avg(1 / F.col("n_docs")), F.lit(1.0)).alias("noise"),
    ).first()
    within = prior["mean"] * (1 - prior["mean"])
    between = max(prior["var"] - within * prior["noise"], 1e-6 * within)
    strength = max(within / between - 1, 0.0) if within else 1.0
    shrunk = (F.col("n_failed") + strength * prior["mean"]) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn(
        "host_kept", F.col("failure_rate") <= MAX_HOST_FAILURES
    )


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, the metrics, ``base_failed`` and ``kept``.

    ``kept`` is false for documents that fail a base rule and for all documents
    of a rejected host. Rows that repeat an id are judged each on its own.
    """
    measured = docs.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m"))
    carried = stored(measured.withColumn("failed", base_failed(F.col("m"))), "document-metrics")
    verdicts = stored(host_verdicts(carried).select("host", "host_kept"), "host-verdicts")
    return carried.join(verdicts, "host", "left").select(
        "doc_id",
        *(F.col("m")[m].alias(m) for m in METRICS),
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that :func:`judge_documents` keeps, with all their columns.

    The verdicts are stored without the texts, which would take the space of
    another corpus, and ``docs`` is read again. Equal texts measure the same, so
    a document that fails is known by its id and hashed text.
    """
    judged = stored(
        docs.select(
            F.col("doc_id").alias("failed_id"),
            F.xxhash64("text").alias("failed_key"),
            F.col(host).alias("host"),
            base_failed(measures(F.col("text"))).alias("failed"),
        ),
        "judged-documents",
    )
    failures = stored(judged.filter("failed").select("failed_id", "failed_key").distinct(), "failed-documents")
    rejected = stored(host_verdicts(judged).filter("not host_kept").select("host"), "rejected-hosts")
    is_failure = same(F.col("doc.doc_id"), F.col("failed_id")) & (F.xxhash64("doc.text") == F.col("failed_key"))
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(failures, is_failure, "left_anti")
        .join(rejected, F.col("doc")[host] == F.col("host"), "left_anti")
        .select("doc.*")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of every document and whether the quality rules keep it."""
    return judge_documents(read_documents(spark, tables_dir))
