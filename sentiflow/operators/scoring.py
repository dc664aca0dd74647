"""Scoring raw text with a saved Naive Bayes model, batch or stream alike.

The model's saved preprocessing recipe turns text into tokens, so training and
scoring cannot drift apart; every row is scored on its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions import stemming
from sentiflow.functions import text as X
from sentiflow.operators.naive_bayes import NaiveBayesModel


def words_for(text: Column, recipe: dict) -> Column:
    """Token list of raw text under a model's saved preprocessing recipe."""
    if recipe.get("text", "clean_text") == "clean_text":
        words = X.clean_tokens(text)
    else:
        words = X.tokenize(text)
    if recipe.get("stem"):
        words = stemming.stem_tokens(words)
    return words


def score_text(
    df: DataFrame, model: NaiveBayesModel, text_col: str = "text", null_text_scored: bool = True
) -> DataFrame:
    """Add ``words``, ``n_tokens`` and ``prediction`` for a text column.

    Null text gives empty words; its prediction is the prior's class, or null
    when ``null_text_scored`` is off.
    """
    words = F.coalesce(words_for(F.col(text_col), model.recipe), F.array().cast("array<string>"))
    scored = model.predict(df.withColumn("words", words), "words")
    scored = scored.withColumn("n_tokens", F.size("words").cast("int"))
    if not null_text_scored:
        scored = scored.withColumn(
            "prediction", F.when(F.col(text_col).isNotNull(), F.col("prediction"))
        )
    return scored


def decode_relay(lines: DataFrame) -> DataFrame:
    """Relay lines with their framed text decoded."""
    return lines.withColumn("text", X.decode_frame("value"))
