"""Token alignment and token counts against the tokenizer libraries, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from aloft.llm import token_alignment as ta
from aloft.llm import token_counts as tc

CHARACTERS = "abc XYZ  \n\t'sreltdm0129.,!?<|>éñßΣ中文한글 ▁\u0085​🙂👩‍👧́İ"


def odd_texts(n: int) -> list[str | None]:
    r = random.Random(3)
    texts = ["".join(r.choice(CHARACTERS) for _ in range(r.randrange(1, 80))) for _ in range(n)]
    return [None, "", " ", "\n\n", "it's I'LL ''s 'tis", "a<|endoftext|>b <|startoftext|>", "ab" * 100_000,
            "the river and the stone " * 5000, "same text", "same text", *texts]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows(spark):
    texts = odd_texts(300)
    table = spark.createDataFrame([(i if i % 50 else None, t, 1.5, i) for i, t in enumerate(texts)],
                                  "doc_id bigint, text string, block double, `n.a` int")
    return texts, table.repartition(3)


def plain_alignment(folder: str, texts: list[str | None]) -> list[dict]:
    """The same figures, token by token and with every pair compared."""
    a_side = Tokenizer.from_file(f"{folder}/{ta.BYTE_FILE}")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{ta.PIECE_FILE}")
    a_bytes, b_bytes = ta.ByteTokenizer(f"{folder}/{ta.BYTE_FILE}").as_bytes, ta.PieceTokenizer(f"{folder}/{ta.PIECE_FILE}").as_bytes
    found, counts = [], Counter()
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if text and not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == (" " + text).encode():
            a, b = [], []
        spans = []
        for ids, table in ((a, a_bytes), (b, b_bytes)):
            at, side = 0, []
            for i in ids:
                side.append((at, at + len(table[i]), i))
                at += len(table[i])
            spans.append(side)
        links, first = [], 0
        for low, high, i in spans[0]:
            while first < len(b) and spans[1][first][1] <= low:
                first += 1
            k = first
            while k < len(b) and spans[1][k][0] < high:
                links.append((i, spans[1][k][2]))
                k += 1
        shared = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
        groups = [[",".join(str(i) for low, high, i in side if start < high <= end) for side in spans]
                  for start, end in zip([0, *shared], shared)] if len(a) < 5000 else None
        counts.update(links)
        found.append({"n_a": len(a), "n_b": len(b), "n_groups": len(shared), "links": links, "groups": groups})
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for row in found:
        row["n_best"] = sum(counts[link] == highest[link[1]] for link in row["links"])
        row["count_sum"] = sum(counts[link] for link in row["links"])
    return found


def test_alignment_equals_plain_version(spark, rows, folder, tmp_path):
    texts, table = rows
    table.write.parquet(f"{tmp_path}/documents.parquet")
    result = ta.document_alignments(spark, str(tmp_path), folder)
    assert result.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = Counter()
    for i, row in enumerate(plain_alignment(folder, texts)):
        digest = "" if not row["n_a"] else row["groups"] and hashlib.sha256(
            ";".join("|".join(g) for g in row["groups"]).encode()).hexdigest()
        expected[(i if i % 50 else None, row["n_a"], row["n_b"], row["n_groups"], len(row["links"]), row["n_best"],
                  row["count_sum"], digest)] += 1
    long = {key[0] for key in expected if key[-1] is None}
    got = Counter((*r[:-1], None if r.doc_id in long else r.groups_sha256) for r in result.collect())
    assert got == expected
    assert sum(n for key, n in expected.items() if key[1] == 0) > 3


def test_alignment_keeps_all_bytes(rows, folder):
    texts, table = rows
    first, second = ta.ByteTokenizer(f"{folder}/{ta.BYTE_FILE}"), ta.PieceTokenizer(f"{folder}/{ta.PIECE_FILE}")
    aligned = ta.align(table, first, second)
    assert aligned.columns == [*table.columns, "alignment"]
    for row in aligned.select("text", "alignment.groups").collect():
        for group in row.groups:
            assert b"".join(first.as_bytes[i] for i in group.a) == b"".join(second.as_bytes[i] for i in group.b)
        if row.groups:
            assert b"".join(first.as_bytes[i] for g in row.groups for i in g.a) == (" " + row.text).encode()


def test_token_counts_equal_library(spark, rows, folder, tmp_path):
    texts, table = rows
    library = Tokenizer.from_file(f"{folder}/{tc.TOKENIZER_FILE}")
    expected = Counter((i if i % 50 else None, len((t or "").encode()), n := len(library.encode(t or "").ids), n > 2048)
                       for i, t in enumerate(texts))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    result = tc.document_token_counts(spark, str(tmp_path), f"{folder}/{tc.TOKENIZER_FILE}")
    assert result.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert Counter(map(tuple, result.collect())) == expected


def test_chunks_compose_to_the_whole(folder):
    transducer = tc.Transducer(f"{folder}/{tc.TOKENIZER_FILE}")
    text = "It's " + "abcdefghij" * 30 + " 1234 internationalization... " * 5
    symbols, = tc.word_symbols([tc.lowered(text)], transducer.kinds)
    whole = transducer.count(symbols)
    assert whole == len(Tokenizer.from_file(f"{folder}/{tc.TOKENIZER_FILE}").encode(text).ids)
    assert {transducer.count(symbols, chunk) for chunk in (1, 2, 3, 7, 64, 500)} == {whole}


def test_empty_tables(spark, folder, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert ta.document_alignments(spark, str(tmp_path), folder).count() == 0
    assert tc.document_token_counts(spark, str(tmp_path), f"{folder}/{tc.TOKENIZER_FILE}").count() == 0
