"""Helpers shared by the corpus operators: tables, samples, folds and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.session import run_id, work_path

HELD_OUT_FOLDS = 5


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage: later stages, and retries after a lost executor,
    read the files instead of repeating the work.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{run_id()}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: pa.Array, max_chars: int) -> Iterator[list[str | None]]:
    """The texts in runs of about ``max_chars`` bytes, which bounds what a task holds; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + max_chars, "right")))
        yield texts[low:high].to_pylist()
        low = high


def iterator_udf(function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], result_type: str) -> Callable:
    """An Arrow function over all batches of a partition, so that it can keep what it has learned."""
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, result_type)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df`` at most, chosen by the hash of ``key``.

    The choice depends only on the keys and the row count, so a rerun or a
    retried task sees the same sample.
    """
    rows = df.count()
    if rows <= max_rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * max_rows / rows))


def connected_components(links: DataFrame, a: str, b: str, name: str = "components") -> DataFrame:
    """Smallest node id reachable from each linked node: rows ``(node, component)``.

    Alternates two star contractions until nothing changes: every node
    points its larger neighbours, then its smaller ones, at the smallest
    neighbour it knows.  The number of rounds grows with the logarithm of the longest
    chain.  Each round is written to the shared work folder, so a lost
    executor repeats one round at most.  Minima are combined before the
    shuffle, and a node with very many neighbours meets one row only in the
    joins, which adaptive execution splits.  No side of a join is broadcast, as
    the links grow with the data.  Nodes without links are absent.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    pairs = written(pairs, name)
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest.hint("merge"), "u").select(F.explode(F.array(
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("p")).select("p.u", "p.v")
        pairs = written(small.where("u <> v").distinct(), name)
        now = _state(pairs)
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum of the pairs."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
