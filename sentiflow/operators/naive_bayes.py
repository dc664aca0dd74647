"""Multinomial Naive Bayes on hashed term counts, trained as a grouped sum.

With smoothing ``λ``, ``K`` classes, ``N`` training rows and ``F`` hash
buckets::

    log_prior(c)     = ln((rows(c) + λ) / (N + K·λ))
    log_lik(c, j)    = ln((count(c, j) + λ) / (tokens(c) + F·λ))
    prediction       = argmax_c log_prior(c) + Σ_j tf(j) · log_lik(c, j)

Ties go to the lower label, so an empty token list gets the highest-prior
class. Training is two aggregations: per-class row and token totals, and
per-(class, bucket) term counts. The second spreads over up to ``K·F`` keys
and combines map-side, so no single task merges dense per-class vectors
however large the corpus or skewed its labels. The fitted model is at most
``K·F`` numbers, a size fixed by the settings rather than the data; scoring
broadcasts it once and evaluates each Arrow batch with NumPy on executors.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow import session
from sentiflow import settings as S
from sentiflow.functions.arrays import explode_rows
from sentiflow.functions.features import as_sparse, hash_tokens, non_null_tokens, sparse_parts


def label_list(df: DataFrame, label_col: str = "score") -> list[int]:
    """Distinct non-null labels ascending."""
    rows = df.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    labels = sorted(int(r.label) for r in rows.collect())
    if not labels:
        raise ValueError("no labelled training rows")
    return labels


@dataclass
class NaiveBayesModel:
    """A fitted model: class totals, per-bucket term counts and settings."""

    labels: list[int]
    class_rows: list[tuple[int, int, float]]  # (label, n_rows, n_tokens)
    terms: DataFrame  # label int, bucket int, count double
    num_features: int = S.NUM_FEATURES
    smoothing: float = S.SMOOTHING
    recipe: dict = field(default_factory=dict)
    _broadcast: object = field(default=None, repr=False)

    # -- summaries -------------------------------------------------------
    def log_priors(self) -> list[float]:
        n_total = sum(r[1] for r in self.class_rows)
        k = len(self.class_rows)
        lam = self.smoothing
        return [math.log((r[1] + lam) / (n_total + k * lam)) for r in self.class_rows]

    def class_table(self, spark: SparkSession) -> DataFrame:
        """label, n_rows, n_tokens, log_prior: one row per class."""
        rows = [
            (label, n_rows, float(n_tokens), prior)
            for (label, n_rows, n_tokens), prior in zip(self.class_rows, self.log_priors())
        ]
        return spark.createDataFrame(
            rows, "label int, n_rows long, n_tokens double, log_prior double"
        )

    def label_index_table(self, spark: SparkSession) -> DataFrame:
        """index (0-based, double) and label: how class indexes decode."""
        return spark.createDataFrame(
            [(float(i), label) for i, label in enumerate(self.labels)], "index double, label int"
        )

    # -- persistence -----------------------------------------------------
    def save(self, path: str) -> None:
        spark = self.terms.sparkSession
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        meta = {
            "kind": "multinomial_naive_bayes",
            "labels": self.labels,
            "class_rows": [list(r) for r in self.class_rows],
            "num_features": self.num_features,
            "smoothing": self.smoothing,
            "recipe": self.recipe,
        }
        session.write_json_settings(spark, f"{path}/settings", json.dumps(meta))
        # Later use reads the stored counts instead of re-running training.
        self.terms = spark.read.parquet(f"{path}/terms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesModel:
        meta = json.loads(session.read_json_settings(spark, f"{path}/settings"))
        if meta.get("kind") != "multinomial_naive_bayes":
            raise ValueError(f"{path} holds no Naive Bayes model")
        return cls(
            labels=[int(x) for x in meta["labels"]],
            class_rows=[(int(a), int(b), float(c)) for a, b, c in meta["class_rows"]],
            terms=spark.read.parquet(f"{path}/terms"),
            num_features=int(meta["num_features"]),
            smoothing=float(meta["smoothing"]),
            recipe=meta.get("recipe", {}),
        )

    # -- scoring ---------------------------------------------------------
    def _log_likelihoods(self) -> np.ndarray:
        """K x F matrix of per-bucket log likelihoods (bounded by settings)."""
        k, f, lam = len(self.labels), self.num_features, self.smoothing
        tokens = np.array([r[2] for r in self.class_rows], dtype=np.float64)
        denom = np.log(tokens + f * lam)
        counts = np.zeros((k, f), dtype=np.float64)
        pdf = self.terms.select("label", "bucket", "count").toPandas()
        if len(pdf):
            row_of = {label: i for i, label in enumerate(self.labels)}
            rows = pdf["label"].map(row_of).to_numpy()
            counts[rows, pdf["bucket"].to_numpy()] = pdf["count"].to_numpy()
        return np.log(counts + lam) - denom[:, None]

    def _model_broadcast(self):
        if self._broadcast is None:
            sc = self.terms.sparkSession.sparkContext
            self._broadcast = sc.broadcast(
                {
                    "log_lik": self._log_likelihoods(),
                    "log_prior": np.array(self.log_priors(), dtype=np.float64),
                    "labels": np.array(self.labels, dtype=np.int64),
                }
            )
        return self._broadcast

    def _weigh(self, vector: Column | str, result, result_type: T.DataType) -> Column:
        """``result(weights, labels)`` with a row of weights per label, log prior plus
        log likelihoods, for a batch of hashed term-count vectors."""
        bc = self._model_broadcast()

        def weigh(v: pa.Array) -> pa.Array:
            model = bc.value
            log_lik, log_prior, labels = model["log_lik"], model["log_prior"], model["labels"]
            n = len(v)
            indices, values = as_sparse(v)
            lengths = np.diff(np.asarray(indices.offsets))
            flat_idx = np.asarray(indices.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)
            flat_val = np.asarray(values.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            scores = np.repeat(log_prior[:, None], n, axis=1)
            if len(flat_idx):
                owner = np.repeat(np.arange(n), lengths)
                for c in range(len(labels)):
                    scores[c] += np.bincount(
                        owner, weights=log_lik[c, flat_idx] * flat_val, minlength=n
                    )
            return result(scores, labels)

        udf = F.arrow_udf(weigh, result_type)
        return udf(F.col(vector) if isinstance(vector, str) else vector)

    def predict_vector(self, vector: Column | str) -> Column:
        """Predicted label (int) of a hashed term-count vector column."""

        def best(scores: np.ndarray, labels: np.ndarray) -> pa.Array:
            return pa.array(labels[np.argmax(scores, axis=0)].astype(np.int32), pa.int32())

        return self._weigh(vector, best, T.IntegerType())

    def label_weights(self, vector: Column | str) -> Column:
        """The weight of every label, in the order of ``labels``, for a vector column."""

        def every(scores: np.ndarray, labels: np.ndarray) -> pa.Array:
            return pa.array(list(scores.T), pa.list_(pa.float64()))

        return self._weigh(vector, every, T.ArrayType(T.DoubleType()))

    def predict(
        self, df: DataFrame, words_col: str = "words", output_col: str = "prediction"
    ) -> DataFrame:
        """Add the predicted label of each row's token list (null lists are empty)."""
        hashed = hash_tokens(df, words_col, "__nb_features", self.num_features)
        return hashed.withColumn(output_col, self.predict_vector("__nb_features")).drop(
            "__nb_features"
        )


def train_naive_bayes(
    df: DataFrame,
    label_col: str = "score",
    words_col: str = "words",
    num_features: int = S.NUM_FEATURES,
    smoothing: float = S.SMOOTHING,
    recipe: dict | None = None,
    features_col: str | None = None,
) -> NaiveBayesModel:
    """Fit multinomial Naive Bayes on rows with a non-null label.

    ``features_col`` may name an already hashed vector column (for example a
    persisted feature table shared with another model); otherwise
    ``words_col`` is hashed here.
    """
    rows = df.where(F.col(label_col).isNotNull())
    labels = label_list(rows, label_col)
    label = F.col(label_col).cast("int").alias("label")
    if features_col is None:
        # Count (label, term) pairs in the JVM first; only the distinct pairs
        # are hashed, so Python work grows with the vocabulary, not the corpus.
        words = non_null_tokens(words_col)
        per_term = (
            explode_rows(rows.select(label, words.alias("words")), F.col("words"), "term", ("label",))
            .groupBy("label", "term")
            .agg(F.count(F.lit(1)).cast("double").alias("n"))
        )
        hashed = hash_tokens(per_term.withColumn("__one", F.array("term")), "__one", "__v", num_features)
        terms = (
            hashed.select("label", sparse_parts("__v").indices[0].alias("bucket"), "n")
            .groupBy("label", "bucket")
            .agg(F.sum("n").alias("count"))
        )
        class_totals = rows.groupBy(label).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.size(words)).cast("double").alias("n_tokens"),
        )
    else:
        parts = rows.select(label, sparse_parts(features_col).alias("p"))
        terms = (
            parts.select("label", F.explode(F.arrays_zip("p.indices", "p.counts")).alias("t"))
            .groupBy("label", F.col("t.indices").alias("bucket"))
            .agg(F.sum("t.counts").alias("count"))
        )
        class_totals = parts.groupBy("label").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.aggregate("p.counts", F.lit(0.0), lambda acc, x: acc + x)).alias("n_tokens"),
        )
    totals = {
        int(r.label): (int(r.n_rows), float(r.n_tokens or 0.0))
        for r in class_totals.collect()
    }
    class_rows = [(label, *totals[label]) for label in labels]
    return NaiveBayesModel(
        labels=labels,
        class_rows=class_rows,
        terms=terms,
        num_features=num_features,
        smoothing=smoothing,
        recipe=dict(recipe or {}),
    )


def decode_index(index: Column | str, labels: list[int]) -> Column:
    """Map a class index (double) back to its label; only predictions decode."""
    c = F.col(index) if isinstance(index, str) else index
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), c.cast("int") + 1)


def encode_label(label: Column | str, labels: list[int]) -> Column:
    """0-based class index (double) of a label in the ascending label list."""
    c = F.col(label) if isinstance(label, str) else label
    return (F.array_position(F.array(*[F.lit(x) for x in labels]), c) - 1).cast("double")
