"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. For each position of the code, a
binary classifier on byte trigrams learns to tell the languages with +1 from
those with -1. A text's margins at all positions are compared with every
codeword, and the one with the smallest weighted loss names the language, even
where single classifiers err. Texts whose best two languages are close are
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.batches import slices
from sentiflow.llm.common import read_documents

BUCKETS = 1 << 15
UNKNOWN = "und"
# Labelled documents per language that the classifiers learn from, at most
# (about; they are picked by a hash of their text).
SAMPLE_PER_LANGUAGE = 5_000
AMBIGUOUS_BELOW = 0.8
# How steeply the loss rises when a margin points away from the codeword.
STEEPNESS = 4.0


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x positions, +1 or -1
    weights: np.ndarray  # positions x buckets: log odds of a trigram
    reliability: np.ndarray  # of each position, summing to 1


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte trigrams of lower-cased texts, where each text's begin, and
    how many each has."""
    folded = pc.utf8_lower(pc.fill_null(texts, ""))
    offsets = np.frombuffer(folded.buffers()[1], np.int32)[folded.offset :][: len(folded) + 1]
    data = folded.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    wide = raw.astype(np.uint32)
    codes = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    codes = (codes * np.uint32(2654435761)) >> np.uint32(17)
    counts = np.maximum(np.diff(offsets) - 2, 0)
    return codes.astype(np.int32), (offsets[:-1] - offsets[0]).astype(np.int64), counts


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for part in slices(batches):
        codes, starts, counts = trigrams(part["text"])
        for language, start, n in zip(part["lang"].to_pylist(), starts, counts):
            total = totals.setdefault(language, np.zeros(BUCKETS, np.int64))
            total += np.bincount(codes[start : start + n], minlength=BUCKETS)
    for language, total in totals.items():
        found = np.flatnonzero(total)
        yield pa.record_batch(
            [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(total[found])],
            ["lang", "bucket", "n"],
        )


def codewords(n_languages: int) -> np.ndarray:
    """Rows of a Hadamard matrix: any two differ in half of their positions."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < max(8, 2 * n_languages):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    code = matrix[1 : n_languages + 1]
    return code[:, np.abs(code.sum(axis=0)) < n_languages]


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit the classifiers on rows of ``text`` and ``lang``; null in either is skipped.

    Trigram counts are summed by Spark. The driver receives one number per
    language and trigram bucket.
    """
    usable = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.empty((0, 0)), np.empty((0, BUCKETS)), np.empty(0))
    share = F.create_map(
        *(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n)))
    )
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    counted = (
        usable.filter(picked)
        .mapInArrow(_count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.full((len(languages), BUCKETS), 0.5)
    row = {k: i for i, k in enumerate(languages)}
    np.add.at(counts, (counted["lang"].map(row).to_numpy(int), counted["bucket"].to_numpy(int)), counted["n"])
    chance = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.stack(
        [np.log(chance[c > 0].mean(axis=0) / chance[c < 0].mean(axis=0)) for c in code.T]
        or [np.zeros(BUCKETS)]
    )
    if not code.size:  # one language: nothing to tell apart
        return Model(languages, np.ones((1, 1)), weights, np.ones(1))
    # The margin that a language's own texts have on average, at each position.
    typical = (chance @ weights.T) * code
    weights /= typical.mean(axis=0)[:, None]
    reliability = np.clip(typical.min(axis=0) / typical.mean(axis=0), 0.05, None)
    return Model(languages, code, weights.astype(np.float32), reliability / reliability.sum())


def decode(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the language with the smallest weighted loss, and its share
    among all languages (0 to 1)."""
    agreement = margins[:, None, :] * model.code[None, :, :]
    loss = np.logaddexp(0, -STEEPNESS * agreement) @ model.reliability
    odds = np.exp(STEEPNESS * (loss.min(axis=1, keepdims=True) - loss))
    return loss.argmin(axis=1), odds.max(axis=1) / odds.sum(axis=1)


def _predictor(shared):
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches):
            texts = part["text"]
            codes, starts, counts = trigrams(texts)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
            known = letters.to_numpy(zero_copy_only=False) & bool(model.languages)
            margins = np.zeros((len(texts), len(model.weights)))
            some = np.flatnonzero(counts)
            if len(some):
                # Sum from each text's first trigram to its last, skipping what lies between texts.
                bounds = np.column_stack([starts[some], starts[some] + counts[some]]).ravel()
                for k, weight in enumerate(model.weights):
                    each = np.append(weight[codes], np.float32(0))
                    sums = np.add.reduceat(each, bounds, dtype=np.float64)[::2]
                    margins[some, k] = sums / counts[some]
            if model.languages:
                best, score = decode(model, margins)
                names = np.array(model.languages, object)[best]
            else:
                names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            names, score = np.where(known, names, UNKNOWN), np.where(known, score, 0.0)
            yield pa.record_batch(
                [part["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS_BELOW)],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    return predict


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` per document.

    Only the text decides. A null text or one without a letter is ``und`` with
    score 0, and so is every text if the model learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        _predictor(shared), "doc_id long, lang_pred string, score double, ambiguous boolean"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them. The
    others, ``held_out``, show how well the model does on texts it has not seen."""
    docs = read_documents(spark, tables_dir)
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    model = fit(docs.filter(fold != 2))
    return identify_languages(docs, model).select(
        "doc_id", (fold == 2).alias("held_out"), "lang_pred", "score", "ambiguous"
    )
