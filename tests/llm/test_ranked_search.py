"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from aloft.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_ranking(docs, queries, top):
    held = [(i, Counter(plain_words(t))) for i, t in docs if plain_words(t)]
    total = sum(sum(c.values()) for _, c in held)
    holding = Counter(w for _, c in held for w in c)
    rows = []
    for query, text in set(queries):
        scores = []
        for i, counts in held:
            length = 10 + 90 * sum(counts.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[w] + 1)))
                        * (10**9 * counts[w] // (1000 * counts[w] + 8 * length)) for w in set(plain_words(text)) if counts[w])
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:top], 1)]
    return Counter(rows)


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 300)


def test_rankings_equal_plain_version(spark, small_shards):
    r = random.Random(9)
    vocabulary = [f"wörd{i}" for i in range(60)] + ["The", "THE", "a-b", "x_y", "café", "中文字"]

    def text(n):
        return " ".join(vocabulary[int(len(vocabulary) * r.random() ** 2)] for _ in range(n))

    docs = [(i, text(r.randrange(1, 40))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, " .,;"), (1003, docs[3][1]), (1004, docs[3][1]), (5, docs[5][1]), (None, docs[7][1]),
             (1005, text(30_000))]
    queries = [(i, text(8)) for i in range(12)] + [(20, None), (21, ""), (22, "absent"), (3, "the café"), (3, "the café"), (None, "the")]
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, rank int, score string")
    for top, block in ((10, 10**6), (1, 10**6), (3, 100)):
        got = ranked_search.ranked_documents(table.repartition(3), asked, top, block_chars=block)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert Counter(map(tuple, got.collect())) == plain_ranking(docs, [q for q in queries if q[1]], top)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "words")], "item_id bigint, text string")
    assert ranked_search.ranked_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.ranked_documents(docs, queries.limit(0)).count() == 0
    assert ranked_search.ranked_documents(docs, queries).count() == 1
