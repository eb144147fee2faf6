"""Alignment of the tokens that two tokenizers give for the same text.

Both sides are laid over the bytes of the text.  An as-of join finds, for each
token's first byte, the token of the other side that covers it; both directions
together give every pair of tokens that overlap.  Where tokens of both sides
end at the same byte, the text falls into groups that hold the same bytes.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.llm.common import iterator_udf, read_table, text_slices, written

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text aligned together, and bytes of the documents that look up their link counts together.
SLICE_BYTES = 1_000_000
BLOCK_BYTES = 8_000_000
ALIGNMENT_TYPE = "struct<groups:array<struct<a:array<int>,b:array<int>>>,link_a:array<int>,link_b:array<int>>"
DOCUMENT_COLUMNS = "n_a int, n_b int, n_groups int, n_links int, groups_sha256 string"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level byte-pair vocabulary, read from a ``tokenizer.json`` file; special tokens are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["id"] for t in spec["added_tokens"]}
        alphabet = byte_alphabet()
        self.as_bytes = {i: bytes(map(alphabet.__getitem__, token))
                         for token, i in spec["model"]["vocab"].items() if i not in special}
        self.encoding = None

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self.encoding is None:  # built where it is used: it can't be sent to the tasks
            self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, special_tokens={},
                                              mergeable_ranks={b: i for i, b in self.as_bytes.items()})
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model_bytes = file.read()
        self.model = None
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model_bytes)
        self.as_bytes = {i: self._bytes(model, i) for i in range(model.vocab_size())}

    @staticmethod
    def _bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):  # written as <0xHH>
            return bytes([int(piece[3:5], 16)])
        return b"" if model.is_control(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self.model is None:
            self.model = sentencepiece.SentencePieceProcessor(model_proto=self.model_bytes)
        return self.model.encode(texts, num_threads=1)


def token_table(rows: list[list[int]], as_bytes: dict[int, bytes]) -> pd.DataFrame:
    """One row per token: its document, id, first byte and end, counted over all documents."""
    ids = np.fromiter(chain.from_iterable(rows), np.int32)
    sizes = np.zeros(max(as_bytes) + 1, np.int64)
    sizes[list(as_bytes)] = [len(b) for b in as_bytes.values()]
    ends = np.cumsum(sizes[ids])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(rows)), [len(row) for row in rows]), "id": ids,
                         "start": ends - sizes[ids], "end": ends})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Each pair of overlapping tokens once, in text order: ``doc`` and the ids ``id_a`` and ``id_b``."""
    a, b = a[["doc", "id", "start"]], b[["doc", "id", "start"]]
    covered_a = pd.merge_asof(a, b.assign(other=b["start"]), on="start", by="doc", suffixes=("_a", "_b"))
    covered_b = pd.merge_asof(b, a.assign(other=a["start"]), on="start", by="doc", suffixes=("_b", "_a"))
    covered_b = covered_b[covered_b["other"] != covered_b["start"]]  # equal starts are in the first direction too
    return pd.concat([covered_a, covered_b])[["doc", "id_a", "id_b", "start"]].sort_values("start", kind="stable")


@cache
def written_ids(mark: str, below: int) -> np.ndarray:
    """Every token id below ``below`` as decimal text with ``mark`` after it."""
    return np.array([f"{i}{mark}" for i in range(below)], object)


class Alignment:
    """Tokens of both sides of some texts, the groups between common ends, and the links between overlapping tokens.

    A text that is null, empty or not given back byte by byte by either side has none.
    """

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer, texts: list[str | None]):
        self.n_docs, self.n_ids = len(texts), 1 + max(*first.as_bytes, *second.as_bytes)
        given = [t or "" for t in texts]
        rows_a, rows_b = first.encode(given), second.encode(given)
        for k, text in enumerate(given):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(side.as_bytes.__getitem__, rows[k])) != whole
                               for side, rows in ((first, rows_a), (second, rows_b))):
                rows_a[k], rows_b[k] = [], []
        self.a, self.b = token_table(rows_a, first.as_bytes), token_table(rows_b, second.as_bytes)
        self.links = overlaps(self.a, self.b)
        ends_a, ends_b = self.a["end"].to_numpy(), self.b["end"].to_numpy()
        at = np.searchsorted(ends_b, ends_a)
        shared = ends_b[at] == ends_a if len(ends_a) else np.zeros(0, bool)
        # Tokens of each side up to the end of each group.
        self.groups_a, self.groups_b = np.flatnonzero(shared) + 1, at[shared] + 1
        self.group_docs = self.a["doc"].to_numpy()[shared]

    def per_doc(self, docs: np.ndarray) -> np.ndarray:
        """Where each document begins in rows that are sorted by document."""
        return np.searchsorted(docs, np.arange(self.n_docs + 1))

    def columns(self) -> pa.StructArray:
        """One row per text, of ``ALIGNMENT_TYPE``."""
        def lists(offsets: np.ndarray, values) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

        groups = pa.StructArray.from_arrays(
            [lists(np.append(0, ends), pa.array(side["id"].to_numpy()))
             for ends, side in ((self.groups_a, self.a), (self.groups_b, self.b))], ["a", "b"])
        of_links = self.per_doc(self.links["doc"].to_numpy())
        return pa.StructArray.from_arrays(
            [lists(self.per_doc(self.group_docs), groups),
             *[lists(of_links, pa.array(self.links[c].to_numpy(), pa.int32())) for c in ("id_a", "id_b")]],
            ["groups", "link_a", "link_b"])

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``, or an empty string without tokens."""
        ids = [side["id"].to_numpy() for side in (self.a, self.b)]
        parts = np.empty(len(ids[0]) + len(ids[1]), object)
        # Each group's tokens of the first side stand before those of the second one.
        before_b = np.repeat(np.append(0, self.groups_b)[:-1], np.diff(self.groups_a, prepend=0))
        before_a = np.repeat(self.groups_a, np.diff(self.groups_b, prepend=0))
        for side, ends, others, mark in ((ids[0], self.groups_a, before_b, "|"), (ids[1], self.groups_b, before_a, ";")):
            texts = written_ids(",", self.n_ids)[side]
            texts[ends - 1] = written_ids(mark, self.n_ids)[side[ends - 1]]
            parts[np.arange(len(side)) + others] = texts
        parts = parts.tolist()
        bounds = self.per_doc(self.a["doc"].to_numpy()) + self.per_doc(self.b["doc"].to_numpy())
        return [hashlib.sha256("".join(parts[low:high])[:-1].encode()).hexdigest() if low < high else ""
                for low, high in zip(bounds, bounds[1:])]


def align(docs: DataFrame, first: ByteTokenizer, second: PieceTokenizer, text: str = "text",
          output: str = "alignment") -> DataFrame:
    """Add the alignment of both tokenizers' tokens for each whole text.

    ``groups`` holds, in order, the ids of both sides between two common ends;
    all groups together are the whole text.  ``link_a`` and ``link_b`` hold the
    ids of each pair of overlapping tokens.  A text that is null, empty or not
    given back byte by byte by either side has no groups and links.  A column named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))  # as large as the two vocabularies

    def rows(batches):
        for batch in batches:
            for texts in text_slices(batch, SLICE_BYTES):
                yield Alignment(*shared.value, texts).columns()

    return docs.withColumn(output, iterator_udf(rows, ALIGNMENT_TYPE)(F.col(text)))


def _block(number: int, docs: list[pa.StructArray], links: list[np.ndarray]) -> pa.RecordBatch:
    """One row for a block: its documents, its distinct links with their counts, and the packed sequence of links."""
    pairs, sequence, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    packed = pa.Codec("zstd").compress(sequence.astype(np.uint32).tobytes(), asbytes=True)
    docs = pa.concat_arrays(docs)
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), *[pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
                               for v in (docs, pa.array(pairs), pa.array(counts))], pa.array([packed])],
        ["block", "docs", "pairs", "counts", "links"])


def _summed(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """Documents of a block with the counts of their links added up."""
    docs = blocks["docs"].combine_chunks().flatten()
    offsets = np.append(0, np.cumsum(docs.field("n_links").to_numpy(), dtype=np.int64))
    packed = blocks["links"][0].as_py()
    links = np.frombuffer(pa.Codec("zstd").decompress(packed, 4 * int(offsets[-1])), np.uint32)
    order = np.argsort(totals["pair"].to_numpy())

    def added(name: str) -> pa.Array:
        values = totals[name].to_numpy()[order][links]
        return pa.array(np.diff(np.append(0, np.cumsum(values))[offsets]), pa.int64())

    return pa.Table.from_arrays([*docs.flatten(), added("best"), added("total")],
                                [*[f.name for f in docs.type], "n_best", "count_sum"])


def alignment_summaries(docs: DataFrame, first: ByteTokenizer, second: PieceTokenizer, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Per document: tokens of both sides, groups, links, how usual the links are, and a digest of the groups.

    A pair of ids counts as often as it is linked in all documents together.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` counts those
    whose pair is the most frequent one of its second id, ties included.  Texts
    without an alignment have zeros and an empty digest.  Documents are held
    in blocks that one task can hold; each asks once for each of its distinct
    pairs, so the counts, which grow with the corpus, never have to fit in a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))  # as large as the two vocabularies
    id_type = docs.schema[doc_id].dataType.simpleString()
    columns = f"doc_id {id_type}, {DOCUMENT_COLUMNS}"
    nested = columns.replace(" ", ":").replace(",:", ",")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, rows, links = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            low = 0
            for texts in text_slices(batch["text"], SLICE_BYTES):
                found = Alignment(*shared.value, texts)
                n_a, n_b, n_groups, n_links = (
                    pa.array(np.diff(found.per_doc(of)), pa.int32()) for of in (
                        found.a["doc"].to_numpy(), found.b["doc"].to_numpy(), found.group_docs, found.links["doc"].to_numpy()))
                rows.append(pa.StructArray.from_arrays(
                    [batch["doc_id"][low:low + len(texts)], n_a, n_b, n_groups, n_links, pa.array(found.digests(), pa.string())],
                    ["doc_id", *[c.split()[0] for c in DOCUMENT_COLUMNS.split(", ")]]))
                links.append(found.links["id_a"].to_numpy().astype(np.int64) << 32 | found.links["id_b"].to_numpy().astype(np.int64))
                low += len(texts)
                size += sum(len(t) for t in texts if t)
                if size >= BLOCK_BYTES:
                    yield _block(number, rows, links)
                    number, size, rows, links = number + 1, 0, [], []
        if rows:
            yield _block(number, rows, links)

    aligned = written(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        blocks, f"block bigint, docs array<struct<{nested}>>, pairs array<bigint>, counts array<bigint>, links binary"),
        "aligned-blocks")
    asked = aligned.select("block", F.explode(F.arrays_zip("pairs", "counts")).alias("p")).select(
        "block", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("count"))
    of_second = Window.partitionBy(F.expr("pair & 4294967295"))  # at most one row per id of the first side
    totals = asked.groupBy("pair").agg(F.sum("count").alias("total")).withColumn(
        "best", (F.col("total") == F.max("total").over(of_second)).cast("bigint"))
    answers = asked.select(F.col("block").alias("asking"), "pair").join(totals, "pair")
    return aligned.select("block", "docs", "links").groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(
        _summed, f"{columns}, n_best bigint, count_sum bigint")


def document_alignments(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document.

    The digest tells whether two runs give the same groups.  The vocabularies
    are read from ``folder``, or from the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = alignment_summaries(docs, ByteTokenizer(f"{folder}/{BYTE_FILE}"), PieceTokenizer(f"{folder}/{PIECE_FILE}"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
