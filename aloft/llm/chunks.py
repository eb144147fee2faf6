"""Passages that repeat across documents, by content-defined chunking.

A chunk ends where the rolling gear hash of the last 32 bytes is the smallest of
some window of positions, so the cuts move with the content: text inserted
before a passage does not change the chunks inside it, and every window within
a passage has a cut.  Chunks are compared by digest together with the 32 bytes
before them, and neighbouring chunks that also occur elsewhere are joined to
passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.llm.common import read_table, written

AVERAGE_BYTES = 40
# Shortest repeated run that is reported.  Less than two average chunks at each
# end of a repeated passage are not covered, so every passage of 100 characters
# and 160 bytes more is found, which is about 50 words.
MIN_CHARS = 100

GEAR_BYTES = 32
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
BLOCK = 1 << 20
CHUNK_TYPE = "array<struct<start:int,end:int,digest:bigint>>"


def cut_points(data: bytes, average: int = AVERAGE_BYTES) -> np.ndarray:
    """Ends of the chunks of ``data``, its own end included.

    A chunk ends after every byte whose gear hash of the last 32 bytes is the
    smallest in some window of ``2 * average`` bytes, but never within a
    character.  Where text repeats itself at once, as in a ruled line, the same
    smallest hash comes back in every window; there, cuts are about a window apart.
    """
    window = 2 * average
    ends, lows = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(data), BLOCK):
        seen = max(0, start - GEAR_BYTES + 1)
        raw = np.frombuffer(data, np.uint8, min(len(data), start + BLOCK + window) - seen, seen)
        part = GEAR[raw]
        width = 1
        while width < GEAR_BYTES:  # sums of 2, 4, ... 32 shifted bytes
            part[width:] += part[:-width] << np.uint32(width)
            width *= 2
        part[:-1][raw[1:] & 0xC0 == 0x80] = 0xFFFFFFFF
        keys = part[GEAR_BYTES - 1:].astype(np.uint64) << np.uint64(32)
        if len(keys) < window:
            break
        keys |= np.arange(len(keys), dtype=np.uint64)  # the first of equal hashes counts
        width = 1
        while width < window:  # minima of 2, 4, ... positions, then of the whole window
            step = min(width, window - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        keys = keys[np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))]
        ends.append((keys & np.uint64(0xFFFFFFFF)).astype(np.int64) + seen + GEAR_BYTES)
        lows.append(keys >> np.uint64(32))
    ends, first = np.unique(np.concatenate(ends), return_index=True)
    lows = np.concatenate(lows)[first]
    if len(ends) > 1:
        place = np.arange(len(ends))
        group = np.maximum.accumulate(np.where(np.diff(lows, prepend=lows[:1]) != 0, place, 0))
        gap = ends[np.minimum(group + 1, len(ends) - 1)] - ends[group]
        ends = ends[(place - group) % np.maximum(1, window // np.maximum(gap, 1)) == 0]
    return np.union1d(ends, [len(data)])


def _chunk_lists(average: int):
    def chunks(texts: pa.Array) -> pa.Array:
        counts, starts, ends, digests = [], [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            cuts = cut_points(text, average) if text else np.zeros(0, np.int64)
            counts.append(len(cuts))
            if text:
                # Positions are given in characters: bytes that don't continue one.
                chars = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
                ends.append(chars[cuts - 1])
                lows = np.maximum(np.concatenate([[0], cuts[:-1]]) - GEAR_BYTES, 0)
                starts.append(np.where(lows > 0, chars[lows - 1], 0))
                for low, high in zip(lows.tolist(), cuts.tolist(), strict=True):
                    digests.append(xxhash.xxh3_64_intdigest(text[low:high]))
        flat = pa.StructArray.from_arrays([
            pa.array(np.concatenate(starts or [np.zeros(0)]).astype(np.int32)),
            pa.array(np.concatenate(ends or [np.zeros(0)]).astype(np.int32)),
            pa.array(np.array(digests, np.uint64).view(np.int64))], ["start", "end", "digest"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), flat)

    return F.arrow_udf(chunks, CHUNK_TYPE)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      average_bytes: int = AVERAGE_BYTES, min_chars: int = MIN_CHARS) -> DataFrame:
    """Passages of at least ``min_chars`` characters whose chunks occur in other documents too.

    One row per passage: ``doc_id``, ``start`` and ``end`` (character
    positions), ``first_doc_id`` (the smallest id of a document that holds it)
    and ``first`` (whether this is that document).  A stretch whose parts come
    from several documents gives one row for each part, and ``min_chars``
    applies to the whole stretch.  What a document shares with earlier ones in
    less than ``min_chars`` counts as its own, so that the first copy of a
    passage stays in one piece.  Null and empty texts have no passages, text
    repeated only within one document does not count, rows with a null id are
    ignored, and rows that repeat an id count as one document.
    """
    chunks = docs.select(F.col(doc_id).alias("doc_id"), F.explode(_chunk_lists(average_bytes)(F.col(text))).alias("c")) \
        .where("doc_id is not null").select("doc_id", "c.start", "c.end", "c.digest")
    # Written before the join, so that adaptive execution can split a very common chunk.
    shared = written(chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
                     .where("first_doc_id <> last").select("digest", "first_doc_id"), "shared-chunks")
    parts = _joined(chunks.join(shared, "digest").select("doc_id", "start", "end", "first_doc_id"))
    parts = _with_stretch(parts, F.col("first_doc_id") < F.col("doc_id")).withColumn(
        "first_doc_id", F.when(F.col("chars") < min_chars, F.col("doc_id")).otherwise(F.col("first_doc_id")))
    return _with_stretch(_joined(parts.drop("chars")), F.lit(True)).where(F.col("chars") >= min_chars) \
        .select("doc_id", "start", "end", "first_doc_id", (F.col("doc_id") == F.col("first_doc_id")).alias("first"))


def _numbered(spans: DataFrame, kind: Column) -> DataFrame:
    """Add ``run``, which changes at gaps between the spans of a document and where ``kind`` does; cut overlaps."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    spans = spans.withColumn("kind", kind)
    spans = spans.withColumn("before", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("joins", (F.col("before") >= F.col("start")) & (F.lag("kind").over(in_order) == F.col("kind")))
    return spans.withColumn("run", F.sum(F.when(F.col("joins"), 0).otherwise(1)).over(in_order)).withColumn(
        "start", F.least("end", F.greatest("start", "before"))).drop("kind", "joins", "before")


def _joined(spans: DataFrame) -> DataFrame:
    """Neighbouring spans with the same first document as one span."""
    return _numbered(spans, F.col("first_doc_id")).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.first("first_doc_id").alias("first_doc_id")).drop("run")


def _with_stretch(spans: DataFrame, kind: Column) -> DataFrame:
    """Add ``chars``, the length of the stretch of neighbouring spans of one ``kind``."""
    stretch = Window.partitionBy("doc_id", "run")
    return _numbered(spans, kind).withColumn("chars", F.max("end").over(stretch) - F.min("start").over(stretch)).drop("run")


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           average_bytes: int = AVERAGE_BYTES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first that holds it.

    Rows are told apart by id and text, so a repeated id never lends its
    positions to another text.  Equal rows are treated alike, and rows
    without an id stay as they are.
    """
    row = F.when(F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")))
    rows = docs.select(row.alias("row"), F.col(text).alias("text"))
    spans = repeated_passages(rows, "row", "text", average_bytes, min_chars).where("not first").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans")).withColumnRenamed("doc_id", "__id")
    rest = F.aggregate("__spans", F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")), lambda done, span: F.struct(
        F.concat(done["kept"], F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])).alias("kept"),
        span["end"].alias("at")), lambda done: F.concat(done["kept"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return docs.join(spans, row == F.col("__id"), "left").withColumn(
        text, F.when(F.col("__spans").isNull(), F.col(text)).otherwise(rest)).drop("__id", "__spans")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the documents table that repeats across documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
