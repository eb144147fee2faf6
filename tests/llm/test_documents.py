"""Document operators against plain versions on small tables made up for the tests."""

import os
import random

import numpy as np
import pytest

from aloft.llm import benchmarks, chunks, languages, licence_scan, lines, secret_scan, sentencepieces, simhash, toxicity

WORDS = "river stone cloud paper light motor grain field water house north train glass metal forest bread".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ed", "er", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, very long, repeated and nearly equal texts, and columns whose names operators use too."""
    base = prose(1, 400)
    rows = [(1, None), (2, ""), (3, "  \n "), (4, base), (5, base), (6, base.replace("river", "rivers", 1)),
            (7, prose(2, 400)), (8, prose(3, 60_000)), (9, "word"), (9, "word"), (None, prose(4, 300)), (10, "é" * 3000)]
    return spark.createDataFrame([(i, t, "x", 1.5, "y") for i, t in rows],
                                 "doc_id bigint, text string, score string, key double, `a.b` string")


def reachable(ids, linked):
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and component[b] > component[a]:
                    component[b], changed = component[a], True
    return component


def test_simhash_groups_equal_all_pairs(spark):
    r = random.Random(5)
    texts = {}
    for i in range(60):
        words = prose(i // 4, 300).split()
        for _ in range(i % 4):
            words[r.randrange(len(words))] = "changed"
        texts[i + 1] = " ".join(words)
    texts |= {100: None, 101: "", 102: "one two"}
    prints = {i: simhash.fingerprint(t.encode() if t else None) for i, t in texts.items()}
    expected = reachable(texts, lambda a, b: ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3)
    got = simhash.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == expected
    assert len(set(expected.values())) < len(texts) - 5


def test_simhash_of_odd_rows(spark, docs):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert (got[1], got[2], got[3], got[5], got[None]) == (1, 1, 1, 4, None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} >= {1, 4, 7, 8, 9, 10, None}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_fingerprint_keys_are_not_broadcast(spark):
    # Few fingerprints make many keys, so the size of their table says little about the join.
    classes = spark.range(100).selectExpr("xxhash64(id) as simhash", "id")
    assert "BroadcastExchange" not in simhash.fingerprint_links(classes)._jdf.queryExecution().executedPlan().toString()


def test_recurring_lines(spark, docs):
    footer = "Posted by user{} in the section on {} last week with some more words to read"
    rows = [(i, f"{prose(i, 30)}\n{footer.format(i, WORDS[i])}\n{prose(i + 50, 30)}") for i in range(12)]
    copy = prose(99, 30) + "\n" + prose(98, 30)
    rows += [(100 + i, copy) for i in range(12)]
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all("Posted" not in got[i] and got[i] == f"{prose(i, 30)}\n{prose(i + 50, 30)}" for i in range(12))
    assert all(got[100 + i] == copy for i in range(12))  # copies are not boilerplate
    same = lines.drop_recurring_lines(docs)
    assert same.columns == docs.columns and sorted(map(str, same.collect())) == sorted(map(str, docs.collect()))


def test_recurring_lines_of_few_words(spark):
    sentence = "版权所有未经许可不得转载本网站的任何内容2020"
    rows = [(i, f"{prose(i, 40)}\nRead more\n{sentence}\n}}\n42\n第{i}页今天天气很好我们去公园{i * 7}") for i in range(8)]
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: t.replace(f"Read more\n{sentence}\n", "") for i, t in rows}


def test_notice_that_fills_most_of_short_pages(spark):
    notice = prose(60, 60)
    rows = [(i, f"{prose(6000 + i, 20)}\n{notice}") for i in range(40)]
    # Copies with a word put in at different places, too many for one fingerprint group.
    parts = [prose(61 + i, 12) for i in range(6)]
    rows += [(100 + i, "\n".join(f"{prose(6100 + i, 5)} {p}" if n == i % 6 else p for n, p in enumerate(parts))) for i in range(12)]
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(notice in got[i] for i in range(40)) <= 1 and all(prose(6000 + i, 20) in got[i] for i in range(40))
    assert all(any(p in got[100 + i] for i in range(12)) for p in parts)


def test_repeated_passages(spark, docs):
    passage = prose(7, 60)
    rows = [(1, prose(11, 200) + " " + passage + " " + prose(12, 100)), (2, "Inserted. " + prose(13, 77) + " " + passage),
            (3, prose(14, 300)), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in chunks.repeated_passages(table).collect()}
    assert set(got) == {1, 2} and got[1].first and not got[2].first
    for i in (1, 2):
        assert rows[i - 1][1][got[i].start:got[i].end].strip() in passage
    rest = {r.doc_id: r.text for r in chunks.drop_repeated_passages(table).collect()}
    assert rest[1] == rows[0][1] and len(rest[2]) <= len(rows[1][1]) - 100 and rest[4] is None
    assert {r.doc_id for r in chunks.repeated_passages(docs).collect()} == {4, 5, 6}


def test_repeated_id_keeps_its_other_text(spark):
    shared, own = prose(900, 200), prose(901, 300)
    rows = [(1, shared), (2, f"{prose(902, 50)} {shared}"), (2, own), (None, shared)]
    left = chunks.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(1, shared), (2, own), (None, shared)} < {(r.doc_id, r.text) for r in left}
    assert min(len(r.text) for r in left) < len(shared) < len(rows[1][1])


def test_every_passage_keeps_one_copy(spark):
    a, b, short = prose(31, 120), prose(32, 120), prose(33, 12)
    b = f"{b} {short} {prose(34, 120)}"
    rows = [(1, f"{prose(41, 80)} {a} {prose(42, 80)}"), (2, f"{prose(43, 80)} {short} {prose(44, 80)}"),
            (5, f"{prose(45, 80)} {a} {b} {prose(46, 80)}"), (7, f"{prose(47, 80)} {a} {b} {prose(48, 80)}")]
    rest = {r.doc_id: r.text for r in chunks.drop_repeated_passages(
        spark.createDataFrame(rows, "doc_id bigint, text string"), average_bytes=16).collect()}
    assert rest[1] == rows[0][1] and rest[2] == rows[1][1]
    assert b[60:] in rest[5] and a[100:-100] not in rest[5]
    assert len(rest[7]) < len(rows[3][1]) - len(a) - len(b) + 250


def test_short_passages_are_always_found(spark):
    rows = []
    for i in range(600):
        passage = prose(5000 + i, 51)
        rows += [(2 * i, f"{prose(7000 + i, 30)} {passage} {prose(8000 + i, 30)}"), (2 * i + 1, f"{prose(9000 + i, 40)} {passage}")]
    found = chunks.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in found.select("doc_id").collect()} == set(range(1200))


def test_cuts_follow_the_content():
    r = random.Random(8)
    for filler in ("", "-" * 3000, "=-" * 900, "é" * 2000, "漢字" * 700):
        passage = (prose(r.randrange(999), 60) + filler + prose(r.randrange(999), 60)).encode()
        before = [prose(r.randrange(999), 30).encode() for _ in range(2)]
        a, b = ({c - len(x) for c in chunks.cut_points(x + passage + x).tolist()} for x in before)
        inside = range(112, len(passage) - 80)
        assert a & set(inside) == b & set(inside) and len(a) < len(passage) / 20
    long = prose(3, 200_000).encode()
    assert chunks.cut_points(long).tolist()[-1] == len(long) and max(np.diff(chunks.cut_points(long))) <= 80


def test_benchmark_matches(spark, docs):
    item = prose(21, 30)
    words = item.split()
    edited = " ".join(words[:10] + ["x" + words[10]] + words[11:])
    rows = [(1, prose(1, 50) + "\n" + item.upper() + "!! " + prose(2, 9)), (2, prose(3, 50) + " " + edited), (3, prose(4, 90)), (4, None)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short"), (7, item)], "item_id bigint, text string")
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    for block in (benchmarks.BLOCK_CHARS, 50):
        got = sorted(map(tuple, benchmarks.benchmark_matches(table, bench, block_chars=block).collect()))
        assert got == [(1, 7, 0), (2, 7, 1)]
    assert benchmarks.drop_contaminated(docs, bench).count() == docs.count()
    assert benchmarks.benchmark_matches(docs, bench.limit(0)).count() == 0


def edit_distance_to_substring(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        last, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    r = random.Random(3)
    for _ in range(500):
        a, b = "".join(r.choices("abc", k=r.randint(1, 12))), "".join(r.choices("abc", k=r.randint(0, 20)))
        assert benchmarks.nearest_distance(a, b) == edit_distance_to_substring(a, b)


def test_items_found_equal_a_plain_search():
    """Items with words replaced, letters changed or parts missing, at any place of a text."""
    r = random.Random(12)
    items = [(i, prose(300 + i, r.randrange(7, 16))) for i in range(25)]
    finder, found = benchmarks.ItemFinder(items), 0
    for n in range(150):
        words = r.choice(items)[1].split()
        for _ in range(n % 4):
            words[r.randrange(len(words))] = r.choice(["x", "other", "glass", ""])
        text = benchmarks.normalized(f"{prose(n, r.randrange(12))} {' '.join(words)} {prose(n + 500, r.randrange(12))}")
        expected = [(i, d) for i, item in items if (d := edit_distance_to_substring(item, text)) <= int(0.1 * len(item))]
        assert finder.search(text) == expected
        found += len(expected)
    assert found >= 70


def test_licence_notices(spark, docs):
    bsd = licence_scan.BSD_CONDITIONS
    gpl = next(t for name, t in licence_scan.TEMPLATES if name == "GPL-3.0" and "redistribute" in t).split()
    comment = "/*\n * " + "\n * ".join(" ".join(gpl[i:i + 9]) for i in range(0, len(gpl), 9))
    rows = [(1, "Some text.\nReleased under the MIT licence.\nLicensed under the Apache License, Version 2.0!"),
            (2, "The MIT licence of this is released or under."), (3, None),
            (4, "Copyright 2020 Foo. Released under the MIT License. See the LICENSE file."),
            (5, f"{prose(1, 5000)}\n{comment}\n * This program comes without any warranty.\n */\n{prose(2, 50)}"),
            (6, f"Copyright (c) 1999 A. Person\n{bsd}\nTHIS SOFTWARE IS PROVIDED AS IS"),
            (7, f"{bsd} 3. Neither the name of the University nor the names of its contributors may be used to endorse or "
                "promote products derived from this software without specific prior written permission."),
            (8, "This work is licensed under the GNU General Public License, version 2."), (8, "Licensed under CC BY-NC-SA 4.0")]
    got = {(r.doc_id, r.licence) for r in licence_scan.licence_notices(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {(1, "Apache-2.0"), (4, "MIT"), (5, "GPL-3.0"), (6, "BSD-2-Clause"), (7, "BSD-3-Clause"), (8, "GPL-2.0"),
                   (8, "CC-BY-NC-SA-4.0")}
    assert licence_scan.licence_notices(docs).count() == licence_scan.licence_notices(docs.limit(0)).count() == 0
    assert licence_scan.licence_notices(docs, ()).count() == 0


def test_licence_coefficients_equal_all_stretches(spark):
    """One template of random words; texts hold changed copies of it in any place."""
    r = random.Random(4)
    template = r.choices(WORDS, k=14)
    rows = []
    for i in range(120):
        copy = [w if r.random() > i / 400 else r.choice(WORDS) for w in template]
        rows.append((i, " ".join(r.choices(WORDS, k=r.randrange(300)) + copy[:r.randrange(8, 15)] + r.choices(WORDS, k=r.randrange(60)))))
    pairs = lambda words: list(zip(words, words[1:]))
    wanted, expected = set(pairs(template)), {}
    for i, text in rows:
        grams = pairs(text.split())
        stretches = [set(grams[k:k + 13]) for k in range(len(grams)) if grams[k] in wanted]
        best = max((2 * len(s & wanted) / (len(s) + len(wanted)) for s in stretches), default=0)
        if best >= 0.8:
            expected[i] = best
    got = licence_scan.licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string"), (("X", " ".join(template)),))
    assert {r.doc_id: r.dice for r in got.collect()} == pytest.approx(expected) and 20 < len(expected) < 110


def test_secrets_and_false_positives(spark, docs):
    """The credentials here are random strings made up for the test."""
    r = random.Random(9)
    hexa = lambda: "".join(r.choices("0123456789abcdef", k=40))
    rows = [(i, f'{prose(i, 20)} token = "{hexa()}" {prose(i, 5)} unbelievablylongword {"field" * 5}') for i in range(30)]
    rows += [(100 + i, f"{prose(i, 20)} commit {hexa()} {prose(i, 5)}") for i in range(30)] + [(200, None), (201, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    findings = secret_scan.with_features(secret_scan.candidates(table), WORDS)
    labelled = secret_scan.with_features(secret_scan.planted_findings(
        spark.createDataFrame([(i, prose(i, 60)) for i in range(300)] + [(None, None), (400, "")], "doc_id bigint, text string")), WORDS)
    kept = secret_scan.secrets(findings, secret_scan.fit_filter(labelled)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(30)) and all(len(r.finding) == 40 for r in kept)
    assert secret_scan.fit_filter(labelled.where("label = 1")) is None
    assert secret_scan.candidates(docs.where("text is null or text = ''")).count() == 0


def test_forms_of_secrets(spark, docs):
    """The credentials here are made up for the test."""
    value = "0f3a" * 10
    texts = [f"set token={value} now", f'api_secret_access_key = "{value}"', 'password = "hunter2!xy"', f"key {value}==", "x" * 100_000]
    found = secret_scan.with_features(secret_scan.candidates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")), WORDS).collect()
    got = {(r.doc_id, r.finding): (r.credential_word, r.assigned) for r in found}
    assert {r.doc_id for r in found if r.named} == {0, 1, 2}
    assert got == {(0, value): (1, 1), (1, "api_secret_access_key"): (0, 0), (1, value): (1, 1), (2, "hunter2!xy"): (1, 1),
                   (3, value + "=="): (0, 0), (4, "x" * 100_000): (0, 0)}


def test_secrets_in_forms_never_trained_on(spark):
    """The credentials are strings made up from hashes."""
    texts = lambda low, high: spark.createDataFrame([(i, prose(i, 60)) for i in range(low, high)], "doc_id bigint, text string")
    forest = secret_scan.fit_filter(secret_scan.with_features(secret_scan.planted_findings(texts(0, 500)), WORDS))
    new = secret_scan.planted_findings(
        texts(1000, 1400), ("apikey: '{}'", "set pwd={}", "X-Auth-Key: {}", 'credentials = "{}"', "aws_secret_access_key = {}"),
        ("md5 {}", "uuid: {}", 'href="/assets/img/{}"', "tree {}", 'nonce = "{}"'))
    scored = secret_scan.with_features(new, WORDS)
    kept = secret_scan.secrets(scored, forest)
    counts = {r.label: r["count"] for r in scored.groupBy("label").count().collect()}
    found = {r.label: r["count"] for r in kept.groupBy("label").count().collect()}
    assert counts[1] >= 790 and found[1] >= 0.9 * counts[1] and found.get(0, 0) <= 0.1 * counts[0]


def test_dictionary_counts_all_texts(spark):
    texts = [(i, "common words") for i in range(3000)] + [(3000, "Rare"), (3001, None), (3002, "")]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert secret_scan.common_words(table) == ["common", "words"]
    assert secret_scan.common_words(table, share=1 / 6001) == ["common", "rare", "words"]
    assert secret_scan.common_words(table.limit(0)) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_equal_the_library_and_decode_exactly(spark, docs):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=sentencepieces.model_path())
    texts = ["", " ", "  a  b ", "a\nb\t\t", "漢字 🙂🙂", "aaaaaaaaaaaa 1111 ", prose(1, 200), None, "x" * 5000, "don't; http://a_b?c=d"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in sentencepieces.tokenize(table).collect()}
    for i, text in enumerate(texts):
        assert got[i].exact and got[i].token_ids == (None if text is None else library.encode(text))
    assert sentencepieces.tokenize(docs).where("not exact").count() == 0


def test_unigram_model_takes_the_best_sum():
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4, "bc": 5, "c": 6}
    table = sentencepieces.PieceTable(pieces, [-3.0, -3.0, -3.0, -2.0, -1.5, -1.0, -3.0] + [0.0] * 256, list(range(7, 263)), False)
    ids = lambda text: sentencepieces.encode_texts(table, [text])[0].tolist()
    assert ids("abc") == [4, 5] and ids("ab") == [4, 2] and ids("é") == [0, 7 + 0xC3, 7 + 0xA9]


def test_languages_of_held_out_texts(spark, docs):
    other = lambda seed, n: prose(seed, n).translate(str.maketrans("aeiort", "oiueyk"))
    rows = [(i, prose(i, 40) if i % 2 else other(i, 40), "en" if i % 2 else "xx") for i in range(80)]
    filters = languages.fit_filters(spark.createDataFrame(rows[:60], "doc_id bigint, text string, lang string"))
    test = spark.createDataFrame(rows[60:], "doc_id bigint, text string, lang string")
    assert languages.identify_language(test, filters).where("lang_pred <> lang or score < 0.5").count() == 0
    odd = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_language(docs, filters).collect()}
    assert odd[1] == odd[2] == odd[3] == ("und", 0.0) and odd[4][0] == "en"
    empty = languages.fit_filters(test.limit(0))
    assert languages.identify_language(docs, empty).where("lang_pred <> 'und'").count() == 0


def test_more_languages_than_bits_in_a_word(spark):
    """Each language is made up of three letters of its own."""
    letters = [chr(0x4E00 + i) for i in range(3 * 70)]
    def text(i, seed):
        return "".join(random.Random(seed).choices(letters[3 * i:3 * i + 3], k=300))
    rows = [(100 * i + j, text(i, 100 * i + j), f"l{i:02}") for i in range(70) for j in range(3)]
    filters = languages.fit_filters(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    new = spark.createDataFrame([(i, text(i, -i - 1)) for i in range(70)], "doc_id bigint, text string")
    assert [r.lang_pred for r in languages.identify_language(new, filters).orderBy("doc_id").collect()] == [
        f"l{i:02}" for i in range(70)]


def test_folded_words():
    assert toxicity.folded_words("бабушка") == ["бaбyшka"]
    assert toxicity.folded_words("mug\u200bwump MUGWUMP mugwurnp n1nc0mp00p") == ["mugwump", "mugwump", "mugwurnp", "nincompoop"]
    assert toxicity.folded_words(None) == []


def test_toxicity_of_held_out_texts(spark, docs):
    rows = [(i, prose(i, 60) + (" you mugwump and nincompoop" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(150)]
    train = spark.createDataFrame(rows[:100], "doc_id bigint, text string, toxic int")
    lexicon = toxicity.fit_lexicon(train)
    test = spark.createDataFrame(rows[100:], "doc_id bigint, text string, toxic int")
    assert toxicity.score_toxicity(test, lexicon).where("predicted <> toxic").count() == 0
    # Look-alike letters (Cyrillic here) and digits don't hide a word.
    assert lexicon.score("such а mugwumр and n1nc0mp00p, you") >= 0.5 > lexicon.score("such a mug")
    excused = toxicity.ToxicLexicon({" mugwump ": 4.0, " nincompoop ": 4.0}, ["mugwump party", "nincompoop day"], lexicon.scale)
    assert excused.score("the mugwump party and a mugwump") >= 0.5
    assert excused.score("the mugwump party on nincompoop day") < 0.5
    assert toxicity.drop_toxic(docs, lexicon).columns == docs.columns
    assert toxicity.drop_toxic(docs, lexicon).count() == docs.count()
    assert toxicity.score_toxicity(docs, toxicity.fit_lexicon(train.limit(0))).where("predicted = 1").count() == 0
