"""Logistic regression on hashed term counts, with labels indexed ascending.

Spark ML fits the model; its gradient passes use tree aggregation, so the
coefficient vector (one per class, ``F`` buckets long) is combined in a tree
rather than on one task. Labels are indexed in ascending order before the fit,
so labels 0 and 4 give a binary model; only predictions are decoded back.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow import session
from sentiflow import settings as S
from sentiflow.functions.features import hash_tokens
from sentiflow.operators.naive_bayes import decode_index, encode_label, label_list


@dataclass
class LogisticModel:
    """A fitted Spark ML logistic model with its label list and settings."""

    labels: list[int]
    model: LogisticRegressionModel
    num_features: int = S.NUM_FEATURES
    recipe: dict = field(default_factory=dict)

    def save(self, path: str, spark: SparkSession) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        meta = {
            "kind": "logistic_regression",
            "labels": self.labels,
            "num_features": self.num_features,
            "recipe": self.recipe,
        }
        session.write_json_settings(spark, f"{path}/settings", json.dumps(meta))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        meta = json.loads(session.read_json_settings(spark, f"{path}/settings"))
        if meta.get("kind") != "logistic_regression":
            raise ValueError(f"{path} holds no logistic model")
        return cls(
            labels=[int(x) for x in meta["labels"]],
            model=LogisticRegressionModel.load(f"{path}/model"),
            num_features=int(meta["num_features"]),
            recipe=meta.get("recipe", {}),
        )

    def predict_features(
        self, df: DataFrame, features_col: str, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the decoded label predicted from an already hashed vector column."""
        m = self.model.copy()
        m.setFeaturesCol(features_col)
        m.setPredictionCol("__lr_index")
        m.setRawPredictionCol("__lr_raw")
        m.setProbabilityCol("__lr_prob")
        out = m.transform(df)
        return out.withColumn(output_col, decode_index("__lr_index", self.labels)).drop(
            "__lr_index", "__lr_raw", "__lr_prob"
        )

    def predict(
        self, df: DataFrame, words_col: str = "words", output_col: str = "prediction"
    ) -> DataFrame:
        hashed = hash_tokens(df, words_col, "__lr_features", self.num_features)
        return self.predict_features(hashed, "__lr_features", output_col).drop("__lr_features")


def tree_depth(partitions: int) -> int:
    """Depth of the gradient merge tree: two levels up to 4,096 partitions,
    one more level for every further factor of 64, so no merge step combines
    more than about 64 wide gradient vectors."""
    depth = 2
    while partitions > 64 ** depth:
        depth += 1
    return depth


def train_logistic(
    df: DataFrame,
    label_col: str = "score",
    words_col: str = "words",
    num_features: int = S.NUM_FEATURES,
    max_iter: int = S.LOGISTIC_MAX_ITER,
    reg_param: float = S.LOGISTIC_REG_PARAM,
    recipe: dict | None = None,
    features_col: str | None = None,
) -> LogisticModel:
    """Fit L2-regularised logistic regression on rows with a non-null label."""
    rows = df.where(F.col(label_col).isNotNull())
    labels = label_list(rows, label_col)
    if features_col is None:
        rows = hash_tokens(rows, words_col, "__lr_features", num_features)
        features_col = "__lr_features"
    rows = rows.withColumn("__lr_label", encode_label(label_col, labels))
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol="__lr_label",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        fitIntercept=True,
        aggregationDepth=tree_depth(rows.rdd.getNumPartitions()),
    )
    return LogisticModel(
        labels=labels, model=lr.fit(rows), num_features=num_features, recipe=dict(recipe or {})
    )
