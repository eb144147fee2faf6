"""Benchmark items in documents, up to a few edits.

An item may differ from its copy in a document by a small share of its
characters.  Cut into one piece more than edits are allowed, at least one
piece must be there unchanged.  An automaton finds such pieces, and Myers'
bit-parallel edit distance checks the text around each.  The same rule holds for
any run of pieces, so a growing run around the found piece is checked
first, which ends most chance hits after a few characters.
"""

from __future__ import annotations

import math
import re
from functools import cache

import ahocorasick
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm.common import read_table

# Enough to replace one word of a short item or a few words of a long one.
EDITS_PER_CHAR = 0.1
# Shorter items are ordinary phrases that prove nothing.
MIN_CHARS = 40
# Characters of items in one automaton; a larger benchmark takes several passes.
BLOCK_CHARS = 4_000_000
NOT_WORD = re.compile(r"[\W_]+")


def normalized(text: str | None) -> str:
    """Lower-case words and numbers with single spaces; punctuation and line breaks don't matter."""
    return NOT_WORD.sub(" ", (text or "").lower()).strip()


def nearest_distance(item: str, text: str, masks: dict[str, int] | None = None, low: int = 0) -> int:
    """Fewest edits that turn ``item`` into some substring of ``text`` (Myers, one big integer per column).

    ``masks`` may be those of a longer text that holds ``item`` from ``low`` on.
    """
    masks = masks if masks is not None else character_masks(item)
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for char in text:
        same = masks.get(char, 0) >> low & full
        level = (((same & up) + up) ^ up) | same | down
        rises, falls = down | ~(level | up) & full, up & level
        if rises & last:
            distance += 1
        elif falls & last:
            distance -= 1
            best = min(best, distance)
        rises, falls = rises << 1 & full, falls << 1 & full  # a match may begin anywhere
        up, down = falls | ~((same | down) | rises) & full, rises & (same | down)
    return best


def character_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


class ItemFinder:
    """Finds benchmark items ``(id, normalized text)`` in normalized texts."""

    def __init__(self, items: list[tuple[int, str]], edits_per_char: float = EDITS_PER_CHAR):
        self.items, self.found = items, None
        self.edits = [int(edits_per_char * len(text)) for _, text in items]

    def _prepare(self) -> None:
        self.masks = [character_masks(text) for _, text in self.items]
        pieces: dict[str, list[tuple]] = {}
        for k, (_, text) in enumerate(self.items):
            for piece in range(self.edits[k] + 1):
                pieces.setdefault(text[self._cut(k, piece):self._cut(k, piece + 1)], []).append((k, piece, *self._neighbour(k, piece)))
        self.found = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.found.add_word(piece, places)
        self.found.make_automaton()

    def _cut(self, k: int, piece: int) -> int:
        """Where a piece of item ``k`` begins."""
        return len(self.items[k][1]) * piece // (self.edits[k] + 1)

    def _neighbour(self, k: int, piece: int) -> tuple[int, int, str, str]:
        """Where to look, from the piece's end on, for the halves of the other piece of its pair.

        A pair needs one edit at most, so one half is there unchanged.  Without a pair the halves are empty, which any text holds.
        """
        first, last = runs_around(piece, self.edits[k] + 1)[0]
        if last - first != 2:
            return 0, 0, "", ""
        other = first if piece > first else first + 1
        low, high, end = self._cut(k, other), self._cut(k, other + 1), self._cut(k, piece + 1)
        text, middle = self.items[k][1], (low + high) // 2
        return low - end - (other < piece), high - end + (other > piece), text[low:middle], text[middle:high]

    def _distance(self, k: int, runs: list[tuple[int, int]], start: int, text: str) -> int | None:
        """Edits of item ``k`` near ``start``, or None if one of the runs of pieces needs as many edits as it has pieces."""
        distance = 0
        for first, last in runs:
            edits, low, high = last - first - 1, self._cut(k, first), self._cut(k, last)
            around = text[max(0, start + low - edits):max(0, start + high + edits)]
            distance = nearest_distance(self.items[k][1][low:high], around, self.masks[k], low)
            if distance > edits:
                return None
        return distance

    def search(self, text: str) -> list[tuple[int, int]]:
        """``(id, edits)`` of each item in the text, with the fewest edits."""
        if self.found is None:
            self._prepare()
        if not self.items:
            return []
        best: dict[int, int] = {}
        for end, places in self.found.iter(text):
            for k, piece, low, high, left, right in places:
                near = text[max(0, end + 1 + low):max(0, end + 1 + high)]
                if left not in near and right not in near or best.get(k) == 0:
                    continue
                start = end + 1 - self._cut(k, piece + 1)
                if start >= 0 and text.startswith(self.items[k][1], start):
                    best[k] = 0
                    continue
                distance = self._distance(k, runs_around(piece, self.edits[k] + 1), start, text)
                if distance is not None:
                    best[k] = min(distance, best.get(k, distance))
        return [(self.items[k][0], distance) for k, distance in sorted(best.items())]


@cache
def runs_around(piece: int, pieces: int) -> list[tuple[int, int]]:
    """Runs of pieces that hold ``piece``, from the shortest to all, by halving.

    If all pieces need fewer edits than there are pieces, so does one of the halves.
    """
    first, last, runs = 0, pieces, [(0, pieces)]
    while last - first > 2:
        middle = (first + last) // 2
        first, last = (first, middle) if piece < middle else (middle, last)
        if last - first > 1:
            runs.append((first, last))
    return runs[::-1]


def _search(shared):
    """Arrow function that gives the items in each text."""
    def search(texts: pa.Array) -> pa.Array:
        rows = [[{"item_id": i, "edits": e} for i, e in shared.value.search(normalized(texts[n].as_py()))]
                for n in range(len(texts))]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

    return F.arrow_udf(search, "array<struct<item_id:bigint,edits:int>>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      edits_per_char: float = EDITS_PER_CHAR, min_chars: int = MIN_CHARS,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id`` and ``edits``.

    ``benchmark`` has ``item_id`` and ``text``.  Case, punctuation and white
    space don't count.  Items that are null or have under ``min_chars``
    normalized characters are not searched; null and empty documents hold none.
    The benchmark is read in blocks of about ``block_chars`` characters, each
    shipped to the tasks for one pass over the documents.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        clean = [(r.item_id, t) for r in part if len(t := normalized(r.text)) >= min_chars]
        shared = docs.sparkSession.sparkContext.broadcast(ItemFinder(sorted(clean, key=str), edits_per_char))

        found = docs.select(F.col(doc_id).alias("doc_id"), F.explode(_search(shared)(F.col(text))).alias("m")) \
            .select("doc_id", "m.*")
        result = found if result is None else result.unionByName(found)
    return result.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold no benchmark item, with the columns of ``docs``; rows with a null id stay."""
    found = benchmark_matches(docs, benchmark, doc_id, text).select(F.col("doc_id").alias("__found")).distinct()
    return docs.join(found, docs[doc_id] == found["__found"], "left_anti")


def document_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the documents table."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
