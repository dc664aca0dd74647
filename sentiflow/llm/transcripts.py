"""Recovering speakers and turns from plain transcripts.

A hidden Markov model reads a transcript line by line. Its states are the
speaker's role and whether the line opens a turn; what it sees of a line is the
speaker marker, if any, and the line's form. The Viterbi path gives each line
its role, also where markers are missing, and the turns are then rendered in one
canonical form.

A long transcript is decoded in blocks. Each block is first reduced to a matrix
of the best scores between its entry and exit states; the best states at the
borders follow from those matrices, and the blocks are then decoded on their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.common import stored

ROLES = ("system", "user", "assistant")
MARKERS = {
    "system": "system|instructions?",
    "user": "user|human|question|q|me",
    "assistant": "assistant|ai|bot|answer|a",
}
_MARKER = r"(?i)^\s*[*#>\[(]{0,3}\s*(?:%s)\s*[*\])]{0,3}\s*[:>]\s*[*]{0,2}\s*"
ANY_MARKER = _MARKER % "|".join(MARKERS.values())
N_SEEN = 4 * 2 * 3
N_STATES = 2 * len(ROLES)
# Lines are grouped into blocks by their number divided by this.
BLOCK_SPAN = 4096


class Model(NamedTuple):
    first: np.ndarray  # log chance of each state at the start
    step: np.ndarray  # from state to state
    seen: np.ndarray  # state by observation


def observation(line: Column) -> Column:
    """What the model sees of a line, as a number: marker, question mark, length."""
    marker = F.lit(0)
    for k, role in enumerate(ROLES, 1):
        marker = F.when(line.rlike(_MARKER % MARKERS[role]), k).otherwise(marker)
    length = F.when(F.length(line) < 40, 0).when(F.length(line) < 160, 1).otherwise(2)
    return (marker * 6 + F.when(line.rlike(r"\?\s*$"), 3).otherwise(0) + length).cast("int")


def fit(labelled: DataFrame) -> Model:
    """Count states and transitions in transcripts whose roles are known: rows of
    ``conv_id``, ``line_no``, ``line``, ``role`` and ``opens`` (whether the line
    opens a turn). Spark counts; the driver gets one number per combination."""
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    rows = labelled.select(
        "conv_id", "line_no", (2 * role + F.when(F.col("opens"), 0).otherwise(1)).cast("int").alias("state"),
        observation(F.coalesce("line", F.lit(""))).alias("seen"),
    ).filter("state >= 0")
    before = F.lag("state").over(Window.partitionBy("conv_id").orderBy("line_no"))
    counted = rows.withColumn("before", F.coalesce(before, F.lit(-1))).groupBy("before", "state", "seen").count()
    first, step = np.full(N_STATES, 0.1), np.full((N_STATES, N_STATES), 0.1)
    seen = np.full((N_STATES, N_SEEN), 0.1)
    for r in counted.collect():
        seen[r["state"], r["seen"]] += r["count"]
        if r["before"] < 0:
            first[r["state"]] += r["count"]
        else:
            step[r["before"], r["state"]] += r["count"]
    return Model(*(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (first, step, seen)))


def block_matrix(model: Model, seen: np.ndarray, opening: bool) -> np.ndarray:
    """Best score from each state before a block to each state at its end."""
    start = np.broadcast_to(model.first, (N_STATES, N_STATES)) if opening else model.step
    score = start + model.seen[:, seen[0]]
    for o in seen[1:]:
        score = (score[:, :, None] + model.step[None]).max(axis=1) + model.seen[:, o]
    return score


def viterbi(model: Model, seen: np.ndarray, entry: int, exit_: int) -> np.ndarray:
    """The best states of a block. ``entry`` is the state before it (-1: none),
    ``exit_`` its last state (-1: free)."""
    score = (model.first if entry < 0 else model.step[entry]) + model.seen[:, seen[0]]
    back = np.zeros((len(seen), N_STATES), np.int64)
    for t, o in enumerate(seen[1:], 1):
        ways = score[:, None] + model.step
        back[t] = ways.argmax(axis=0)
        score = ways.max(axis=0) + model.seen[:, o]
    path = np.empty(len(seen), np.int64)
    path[-1] = score.argmax() if exit_ < 0 else exit_
    for t in range(len(seen) - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path


def _borders(table: pa.Table) -> pa.Table:
    """Entry and exit state of every block of one long transcript."""
    table = table.sort_by("block")
    matrices = [np.array(m).reshape(N_STATES, N_STATES) for m in table["matrix"].to_pylist()]
    score, back = matrices[0][0], []
    for m in matrices[1:]:
        ways = score[:, None] + m
        back.append(ways.argmax(axis=0))
        score = ways.max(axis=0)
    exits = [int(score.argmax())]
    for b in reversed(back):
        exits.append(int(b[exits[-1]]))
    exits.reverse()
    return pa.table(
        {
            "conv_id": table["conv_id"], "block": table["block"],
            "entry": pa.array([-1, *exits[:-1]], pa.int32()), "exit": pa.array(exits, pa.int32()),
        }
    )


def _matrices(model: Model):
    def matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [
                block_matrix(model, np.array(s), o).ravel()
                for s, o in zip(b["seen"].to_pylist(), b["opening"].to_pylist())
            ]
            yield pa.record_batch(
                [b["conv_id"], b["block"], pa.array(found, pa.list_(pa.float64()))], ["conv_id", "block", "matrix"]
            )

    return matrices


def _decoder(model: Model):
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            paths = [
                viterbi(model, np.array(s), i, o).astype(np.int32)
                for s, i, o in zip(b["seen"].to_pylist(), b["entry"].to_pylist(), b["exit"].to_pylist())
            ]
            states = pa.array(paths, pa.list_(pa.int32()))
            yield pa.record_batch(
                [b["conv_id"], b["block"], b["lines"], states], ["conv_id", "block", "lines", "states"]
            )

    return decode


def recover_turns(lines: DataFrame, model: Model, block_span: int = BLOCK_SPAN) -> DataFrame:
    """Turns of all transcripts: ``conv_id``, ``start_line``, ``role``, ``text``
    (without the marker) and ``rendered``, the canonical form.

    ``lines`` has ``conv_id``, ``line_no`` and ``line``; numbers rise within a
    transcript and need not be dense. A null line is an empty one. Rows without
    a number, or whose transcript has no id, belong to no transcript and are
    left out; of rows that repeat a number, each is a line.
    """
    numbered = lines.filter("conv_id is not null and line_no is not null").select(
        F.col("conv_id").cast("long"), F.col("line_no").cast("long"), F.coalesce("line", F.lit("")).alias("line")
    )
    blocks = stored(
        numbered.withColumn("seen", observation(F.col("line")))
        .groupBy("conv_id", F.floor(F.col("line_no") / block_span).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line", "seen"))).alias("lines")),
        "transcript-blocks",
    )
    spans = blocks.groupBy("conv_id").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    long = blocks.select("conv_id", "block", F.col("lines.seen").alias("seen")).join(
        stored(spans.filter("low < high"), "long-transcripts"), "conv_id"
    )
    matrices = long.select("conv_id", "block", "seen", (F.col("block") == F.col("low")).alias("opening"))
    borders = stored(
        matrices.mapInArrow(_matrices(model), "conv_id long, block long, matrix array<double>")
        .groupBy("conv_id")
        .applyInArrow(_borders, "conv_id long, block long, entry int, exit int"),
        "block-borders",
    )
    free = F.lit(-1)
    decoded = (
        blocks.join(borders, ["conv_id", "block"], "left")
        .select(
            "conv_id", "block", "lines", F.col("lines.seen").alias("seen"),
            F.coalesce("entry", free).alias("entry"), F.coalesce("exit", free).alias("exit"),
        )
        .mapInArrow(
            _decoder(model),
            "conv_id long, block long, lines array<struct<line_no:long,line:string,seen:int>>, states array<int>",
        )
        .select("conv_id", "block", F.explode(F.arrays_zip("lines", "states")).alias("x"))
        .select("conv_id", "block", "x.lines.line_no", "x.lines.line", F.col("x.states").alias("state"))
    )
    decoded = stored(decoded, "decoded-lines")
    # A turn is known by its first line, which may stand in an earlier block.
    starts = F.when((F.col("state") % 2 == 0), F.col("line_no"))
    in_block = Window.partitionBy("conv_id", "block").orderBy("line_no")
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    open_turns = decoded.groupBy("conv_id", "block").agg(F.max(starts).alias("last"), F.min("line_no").alias("first"))
    carried = open_turns.select(
        "conv_id", "block",
        F.coalesce(F.last("last", True).over(so_far), F.first("first").over(so_far), "first").alias("open"),
    )
    placed = decoded.withColumn("start", F.last(starts, True).over(in_block)).join(carried, ["conv_id", "block"])
    body = F.when(F.col("state") % 2 == 0, F.regexp_replace("line", ANY_MARKER, "")).otherwise(F.col("line"))
    role = F.array(*map(F.lit, ROLES))[F.floor(F.col("state") / 2).cast("int")]
    return (
        placed.groupBy("conv_id", F.coalesce("start", "open").alias("start_line"))
        .agg(
            F.min_by(role, "line_no").alias("role"),
            F.sort_array(F.collect_list(F.struct("line_no", body.alias("body")))).alias("lines"),
        )
        .select("conv_id", "start_line", "role", F.array_join("lines.body", "\n").alias("text"))
        .withColumn("rendered", F.format_string("<|im_start|>%s\n%s<|im_end|>\n", "role", "text"))
    )
