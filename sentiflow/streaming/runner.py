"""Running a streaming query for a bounded time or until its input is drained.

Queries always run with a checkpoint location, so a stopped query restarted
with the same checkpoint resumes without losing or repeating input.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    processing_seconds: float | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query with a checkpoint and either a processing-time trigger
    (``processing_seconds``) or an available-now trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_seconds:
        writer = writer.trigger(processingTime=f"{processing_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(
    writer: DataStreamWriter,
    checkpoint: str,
    processing_seconds: float | None = None,
    max_seconds: float | None = None,
    name: str | None = None,
    run_seconds: float | None = None,
    stopping: threading.Event | None = None,
) -> StreamingQuery:
    """Run until all available input is processed, or ``max_seconds`` pass.

    With ``processing_seconds`` and ``run_seconds`` the query runs for that long
    instead, also while a live input is quiet. ``stopping`` is set right before
    that stop, which breaks off a batch under way: the batch is not committed, so
    the next run delivers it, and its errors are not the query's.

    A query stopped by the time bound keeps its checkpoint; running it again
    with the same checkpoint continues with the remaining input.
    """
    query = start(writer, checkpoint, processing_seconds, name)
    timer = None
    if max_seconds:
        timer = threading.Timer(max_seconds, query.stop)
        timer.daemon = True
        timer.start()
    try:
        if processing_seconds and run_seconds:
            query.awaitTermination(run_seconds)
            if stopping is not None and query.isActive:
                stopping.set()
            query.stop()
        elif processing_seconds:
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination()
    except Exception:
        if query.isActive:
            raise
        log.info("query %s stopped by its time bound", query.name)
    finally:
        if timer is not None:
            timer.cancel()
    if stopping is not None and stopping.is_set():
        return query
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def run_batches(
    writer: DataStreamWriter,
    checkpoint: str,
    batches: int,
    processing_seconds: float = 0.5,
    poll_seconds: float = 0.2,
) -> StreamingQuery:
    """Run a query until it has committed ``batches`` micro-batches, then stop it."""
    query = start(writer, checkpoint, processing_seconds)
    try:
        while query.isActive:
            progress = query.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if len(done) >= batches:
                break
            query.awaitTermination(poll_seconds)
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
