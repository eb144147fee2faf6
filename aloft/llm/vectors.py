"""Near-duplicate vectors: an exact range join in a metric space.

Unit vectors with cosine ``s`` lie ``sqrt(2 - 2 s)`` apart, so "cosine at
least s" is a range join by distance.  Pivots divide each label's vectors
into cells.  For a vector ``x`` of cell ``p``, the triangle inequality bounds
how near anything in cell ``q`` can be; if that is within the range, ``x`` is
also sent to cell ``q``.  Each cell then finds its links on its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm.common import bounded_sample, connected_components, read_table, written

MIN_COSINE = 0.93
# Vectors sampled for pivots, and pivots of a label: the bounds of what is broadcast.
PIVOT_SAMPLE = 20_000
PIVOTS = 8
# Vectors of a cell that one task compares at once; larger cells are dealt out in blocks.
BLOCK_ROWS = 2048


def _usable(vector: str):
    return F.expr(f"{vector} is not null and size({vector}) > 0 and forall({vector}, "
                  f"x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({vector}, x -> x <> 0)")


def _unit(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(classes: DataFrame, pivots: int = PIVOTS, sample: int = PIVOT_SAMPLE) -> dict:
    """By label and vector length: up to ``pivots`` unit vectors far from each other, from a bounded sample."""
    rows = bounded_sample(classes.select("id", "label", "vector"), "id", sample).toPandas().sort_values("id")
    chosen = {}
    for key, group in rows.groupby([rows.label, rows.vector.map(len)]):
        units = _unit(group.vector)
        best, nearest = [0], units @ units[0]
        while len(best) < min(pivots, len(units)) and nearest.min() < 0.9:
            best.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, units @ units[best[-1]])
        chosen[key] = units[best]
    return chosen


def _cells(radius: float, pivots: dict):
    """Rows of each vector for its own cell and for the later cells that it may have links in."""
    def assign(batches):
        for rows in batches:
            out = []
            for key, group in rows.groupby([rows.label, rows.vector.map(len)]):
                centres = pivots.get(key)
                if centres is None:
                    out.append(group[["id", "label", "copies", "vector"]].assign(cell=0, own=True))
                    continue
                cosines = _unit(group.vector) @ centres.T
                own = cosines.argmax(1)
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
                # Distance from x to the plane between its own pivot and the other one.
                gap = (cosines[np.arange(len(own)), own][:, None] - cosines) / apart[own]
                sent = (gap <= radius + 1e-9) & (np.arange(len(centres)) > own[:, None])
                sent[np.arange(len(own)), own] = True
                row, cell = np.nonzero(sent)
                out.append(group[["id", "label", "copies", "vector"]].iloc[row].assign(cell=cell, own=cell == own[row]))
            if out:
                yield pd.concat(out)

    return assign


def _links_within(min_cosine: float, block_rows: int):
    """Of one pair of blocks: links of each vector, and the smallest id that it reaches inside the pair."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, second = key[2], key[3]
        parts = []
        for size, group in rows.groupby(rows.vector.map(len)):
            units, ids = _unit(group.vector), group.id.to_numpy()
            own, block, copies = group.own.to_numpy(), group.block.to_numpy(), group.copies.to_numpy()
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            close = []
            for low in range(0, len(ids), 512):
                part = slice(low, low + 512)
                near = units[part] @ units.T >= min_cosine
                near &= own[part, None] | own  # two guests meet in a cell of their own
                if first != second:
                    near &= block[part, None] != block
                near[np.arange(len(near)), np.arange(low, low + len(near))] = False
                links[part] = near @ copies
                close.append(near)
            order = np.argsort(ids, kind="stable")
            smallest = np.empty_like(order)
            smallest[order] = np.arange(len(ids))
            while True:  # the smallest rank reached, until nothing changes
                before = smallest.copy()
                for i, near in enumerate(close):
                    part = slice(i * 512, i * 512 + len(near))
                    ranks = np.where(near, smallest, len(ids)).min(1)
                    smallest[part] = np.minimum(smallest[part], ranks)
                smallest = np.minimum(smallest, smallest[order[smallest]])
                if (before == smallest).all():
                    break
            found = links > 0
            parts.append(pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[order[smallest[found]]]}))
        return pd.concat(parts)

    return compare


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                           min_cosine: float = MIN_COSINE, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null, their
    lengths are equal and their cosine, in double precision, is at least
    ``min_cosine``.  Vectors that are null, empty, zero or hold a null or
    non-finite component, and those without a label, have no links and are
    their own component; so do vectors without an id, whose component is null.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reachable and ``kept`` says
    whether that is the vector itself.  Equal vectors are merged before
    anything is compared, links are counted where they are found and only
    spanning links leave a task, so a large group of copies stays cheap.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be in (0, 1]")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(
        _usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)))
    # Adding 0.0 makes -0.0 and 0.0 the same key.
    usable = rows.where("usable").withColumn("vector", F.expr("transform(vector, x -> x + 0d)"))
    classes = written(usable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    centres = choose_pivots(classes, pivots)
    schema = classes.select("id", "label", "copies", "vector")
    schema = schema.withColumn("cell", F.lit(0)).withColumn("own", F.lit(True)).schema
    cells = written(classes.mapInPandas(_cells(math.sqrt(2 - 2 * min_cosine), centres), schema), "vector-cells")
    sizes = cells.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    dealt = cells.join(sizes, ["label", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    found = written(dealt.select("label", "cell", "i", "j", "id", "copies", "vector", "own", "block").groupBy(
        "label", "cell", "i", "j").applyInPandas(
        _links_within(min_cosine, block_rows), "id bigint, links bigint, root bigint"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root"), "id", "root", "vector-components")
    labelled = classes.join(counts, "id", "left").join(groups, classes["id"] == groups["node"], "left").select(
        F.col("label").alias("l"), F.col("vector").alias("v"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"))
    linked = usable.join(labelled, (usable["label"] == labelled["l"]) & (usable["vector"] == labelled["v"]))
    result = linked.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return result.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors of the embeddings table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
