"""Ranked search of many short queries over all documents, without random access.

Documents are indexed and searched in shards that one task can hold.  In a
shard every query term has its documents in order of impact.  The lists of a
query are read from the top, side by side (the NRA algorithm): what was read of
a document is the least its score can be, and what the unread ends of the other
lists could still add gives the most.  Documents that can't reach the best ones
any more drop out, and reading ends when the bounds of all others meet, so
places, ties and scores are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.llm.common import iterator_udf, read_table, text_slices, written

TOP = 10
# Characters of queries searched in one pass; more queries take several passes.
BLOCK_CHARS = 4_000_000
SLICE_BYTES = 4_000_000
SHARD_POSTINGS = 4_000_000
# Entries read from each list in the first round; every round reads four times as far.
FIRST_DEPTH = 256
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD_BYTES = bytes(b + 32 if chr(b).isupper() and b < 128 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Words of a text in order, A-Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of the documents hold: rare terms weigh most."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def index_terms(docs: DataFrame, terms: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``n_words``, and the numbers and occurrences of the given terms, to each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # bounded by the block of queries

    def index(batches):
        number = shared.value
        for batch in batches:
            for texts in text_slices(batch, SLICE_BYTES):
                sizes, ends, found, counts = [], [0], [], []
                for text in texts:
                    in_text = words(text)
                    sizes.append(len(in_text))
                    for word, n in Counter(in_text).items():
                        if word in number:
                            found.append(number[word])
                            counts.append(n)
                    ends.append(len(found))
                offsets = pa.array(ends, pa.int32())
                yield pa.StructArray.from_arrays(
                    [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["n_words", "terms", "counts"])

    indexed = iterator_udf(index, "struct<n_words:bigint,terms:array<int>,counts:array<bigint>>")
    return docs.withColumn("__index", indexed(F.col(text))).select(*[f"`{c}`" for c in docs.columns], "__index.*")


class Shard:
    """Documents of one shard with their terms' lists in order of impact."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, documents: int, all_words: int):
        self.ids = rows["doc_id"].combine_chunks()
        n_words = rows["n_words"].to_numpy()
        sizes = np.array([len(t) for t in rows["terms"]], np.int64)
        terms = rows["terms"].combine_chunks().flatten().to_numpy()
        counts = rows["counts"].combine_chunks().flatten().to_numpy()
        docs = np.repeat(np.arange(len(sizes)), sizes)
        length = 10 + 90 * n_words * documents // max(all_words, 1)  # 100 for a document of average length
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        # Place of each document by id, which settles ties; documents without an id come last.
        self.place = np.empty(len(sizes), np.int64)
        self.place[pa.compute.sort_indices(self.ids, null_placement="at_end").to_numpy()] = np.arange(len(sizes))

    def search(self, terms: list[int], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best documents for the terms, and their scores."""
        lists = [(self.docs[low:high], self.impacts[low:high])
                 for low, high in ((self.bounds[t], self.bounds[t + 1]) for t in terms) if low < high]
        least = np.zeros(len(self.place), np.int64)
        in_play = np.ones(len(least), bool)
        read, depth = 0, FIRST_DEPTH
        while True:
            missing, seen = 0, np.zeros(len(least), np.int64)
            for docs, impacts in lists:
                part = docs[read:depth]
                useful = in_play[part]
                least[part[useful]] += impacts[read:depth][useful]
                if depth < len(docs):  # no unread entry of this list adds more than the next one
                    missing += impacts[depth]
                    seen[docs[:depth]] += impacts[depth]
            most = least + missing - seen
            bar = max(np.partition(least, -top)[-top] if len(least) > top else 0, 1)
            in_play &= most >= bar
            if not (most > least)[in_play].any():
                break
            read, depth = depth, 4 * depth
        found = np.flatnonzero(in_play)
        found = found[np.lexsort((self.place[found], -least[found]))[:top]]
        return found, least[found]


def _search_shards(queries: list[list[int]], weights: np.ndarray, documents: int, all_words: int, top: int):
    """Function over batches of indexed documents that gives each shard's best documents for each query."""
    def best(rows: pa.Table) -> pa.RecordBatch:
        shard = Shard(rows, weights, documents, all_words)
        results = [shard.search(terms, top) for terms in queries]
        found = np.concatenate([np.zeros(0, np.int64), *[docs for docs, _ in results]])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(queries)), [len(docs) for docs, _ in results]), pa.int64()),
             shard.ids.take(pa.array(found)),
             pa.array(np.concatenate([np.zeros(0, np.int64), *[scores for _, scores in results]]))],
            ["query", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= SHARD_POSTINGS:
                yield best(pa.Table.from_batches(held))
                held, postings = [], 0
        if held:
            yield best(pa.Table.from_batches(held))

    return search


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
                     query_id: str = "item_id", query_text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` documents for each query: the query's id, ``rank`` from 1, ``doc_id`` and ``score``.

    A term's share of the score grows with its occurrences, but ever less, and shrinks with the
    document's length.  Only scores above 0 are returned, equal ones in order of ``doc_id``.
    Repeated document rows rank one by one.  Repeated query rows count once, and
    rows with one id and different texts are queries of their own.  Null and empty texts find nothing.
    Queries are read in blocks of about ``block_chars`` characters, each with passes of its own over the documents.
    """
    spark = docs.sparkSession
    asked = queries.where(F.col(query_text).isNotNull()).select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    blocks = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    result = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        numbers: dict[bytes, int] = {}
        terms = [[numbers.setdefault(word, len(numbers)) for word in dict.fromkeys(words(row.text))] for row in part]
        index = written(index_terms(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), numbers)
                        .drop("text").where("n_words > 0"), "term-index")
        documents, all_words = index.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([term_weight(documents, holding.get(t, 0)) for t in range(len(numbers))], np.int64)
        schema = f"query bigint, doc_id {index.schema['doc_id'].dataType.simpleString()}, score bigint"
        shards = index.mapInArrow(_search_shards(terms, weights, documents, all_words, top), schema)
        ids = spark.createDataFrame([(i, row.id) for i, row in enumerate(part)],
                                    f"query bigint, `{query_id}` {asked.schema['id'].dataType.simpleString()}")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        found = shards.withColumn("rank", place).where(F.col("rank") <= top).join(ids, "query").select(
            query_id, "rank", "doc_id", "score")
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that each benchmark item's words find first, to see what a model may have read about it."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return ranked_documents(docs, read_table(spark, tables_dir, "benchmark"))
