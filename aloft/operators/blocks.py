"""Numeric blocks for iterative solvers.

An iterative solver makes many passes over the same examples with a
small, changing parameter vector.  Building a column expression per pass
would compile new code each time, and streaming rows through Arrow each
pass re-serializes the data.  Instead, every batch of examples (a
few thousand rows) is converted once into a float matrix and cached; each pass maps a NumPy
function over the cached matrices and sums the small results.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.rdd import RDD
from pyspark.sql import DataFrame


def _to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        buf = io.BytesIO()
        np.save(buf, rows.to_numpy(dtype=float), allow_pickle=False)
        yield pd.DataFrame({"block": [buf.getvalue()]})


def _load(row) -> np.ndarray:
    return np.load(io.BytesIO(row["block"]), allow_pickle=False)


def cached_blocks(rows: DataFrame, columns: list[str]) -> RDD:
    """Float matrices (rows x len(columns)), one per Arrow batch, cached in memory and disk.

    The examples are dealt evenly over the session's default parallelism, so
    every pass uses all cores, and the size of a matrix depends on the batch
    size only.  A lost block is rebuilt from the DataFrame's lineage.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    packed = rows.select(*columns).repartition(parallelism).mapInPandas(_to_blocks, "block binary")
    return packed.rdd.map(_load).persist(StorageLevel.MEMORY_AND_DISK)


def sum_over(blocks: RDD, fn: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``fn(block)`` (a vector of ``size``) over all blocks; one vector per core reaches the driver."""
    return blocks.aggregate(np.zeros(size), lambda total, block: total + fn(block), lambda a, b: a + b)
