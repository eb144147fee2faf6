"""Running streams to the end of what has been delivered, and keyed-table views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aloft.session import run_id


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process every file delivered so far, in micro-batches, then stop.

    Progress is kept in ``checkpoint``; running again resumes after the
    last committed batch.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {name or ''} failed: {err}")


def batch_folder(table: str) -> str:
    """New folder of a keyed table for one applied batch; folders are never reused, so no batch replaces another."""
    return f"{table}/batch={run_id()}"


def latest_per_key(log: DataFrame, keys: tuple[str, ...], order: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """Current rows of a keyed table kept as a log: per key, the row greatest in ``order``.

    ``max`` over a struct keeps it an ordinary aggregation (partial on each
    task), so a hot key never gathers all its versions in one place.
    """
    best = F.max(F.struct(*order, *values)).alias("_best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *values)])
