"""Toxicity of whole texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digit substitutions
as plain letters.  An Aho-Corasick automaton then finds lexicon entries (whole
words and word beginnings) and exception phrases, whose words don't count.
The summed weights, also taken against the length of the text, give the score.
Entries, exceptions, weights and the final scale are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm.common import bounded_sample, held_out, read_table, written

# Cyrillic and Greek letters that look like Latin ones, full-width letters, and digits used as letters.
FOLDED = str.maketrans({
    **dict(zip("абвгдеёзіјкмнорстухѕԁԛԝ", "aбbrдeeзijkmhopctyxsdqw", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeiknoptux", strict=True)),
    **{chr(0xFF41 + i): chr(97 + i) for i in range(26)},
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    # Characters without width, which would split a word unseen.
    **dict.fromkeys("\u00ad\u200b\u200c\u200d\u2060\ufeff"),
})
INNER_SIGNS = re.compile(r"(?<=[^\W\d_])[@$](?=[^\W\d_])")
WORDS = re.compile(r"[^\W\d_]+")

# Bounds of what is learned: labelled texts, lexicon entries, exception phrases.
TRAINING_ROWS = 12_000
ENTRIES = 2_000
EXCEPTIONS = 1_000
BEGINNINGS = (4, 5, 6)
# An entry must be in this many toxic texts and fit the labels this much better than chance (log-likelihood ratio).
MIN_TEXTS = 3
MIN_EVIDENCE = 24.0


def folded_words(text: str | None) -> list[str]:
    """Words of a text, folded; none for null."""
    signs = INNER_SIGNS.sub(lambda m: "a" if m[0] == "@" else "s", (text or "").lower())
    return WORDS.findall(signs.translate(FOLDED))


@dataclass
class ToxicLexicon:
    """Weights by entry: ``" word "`` for a whole word, ``" begin"`` for a word beginning."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    scale: tuple[float, float, float] = (-3.0, 1.0, 0.0)

    def __post_init__(self):
        self._found = None

    def __getstate__(self):
        return self.__dict__ | {"_found": None}

    def hits(self, text: str | None) -> tuple[float, int]:
        """Summed weights, the largest for each word, and the number of words."""
        if self._found is None:
            self._found = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._found.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self._found.add_word(f" {phrase} ", (len(phrase) + 2, None))
            self._found.make_automaton()
        words = folded_words(text)
        if not words or not len(self._found):
            return 0.0, len(words)
        at, excused = {}, []
        for end, (length, weight) in self._found.iter(f" {' '.join(words)} "):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                at[start] = max(weight, at.get(start, 0.0))
        for start, end in excused:
            for i in [i for i in at if start <= i < end]:
                del at[i]
        return sum(at.values()), len(words)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-float(np.dot(self.scale, features(*self.hits(text))))))


def features(total: float, words: int) -> tuple[float, float, float]:
    return 1.0, math.log1p(total), math.log1p(100 * total / max(words, 20))


def _evidence(toxic, clean, n_toxic: int, n_clean: int):
    """Log-likelihood ratio of "more common in toxic texts" against "equally common"."""
    both = (toxic + clean) / (n_toxic + n_clean)
    def log_likelihood(k, n, p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log(1 - p)
    return 2 * (log_likelihood(toxic, n_toxic, toxic / n_toxic) + log_likelihood(clean, n_clean, clean / n_clean)
                - log_likelihood(toxic, n_toxic, both) - log_likelihood(clean, n_clean, both))


def fit_lexicon(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id",
                max_rows: int = TRAINING_ROWS) -> ToxicLexicon:
    """Learn a lexicon from texts labelled 1 (toxic) or 0: up to ``max_rows``, chosen by hash of ``key``.

    Equal texts count once.  Without texts of both labels the lexicon is empty.
    """
    sample = bounded_sample(labelled.select(F.col(text).alias("text"), F.col(toxic).alias("toxic"), F.col(key).alias("key"))
                            .where("text is not null and toxic in (0, 1)"), "key", max_rows)
    sample = sample.groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    totals = dict(sample.groupBy("toxic").count().collect())
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    if not n_clean or not n_toxic:
        return ToxicLexicon({})

    def counted(batches):
        for rows in batches:
            for label, group in rows.groupby("toxic"):
                found: Counter[str] = Counter()
                for words in map(folded_words, group.text):
                    found.update({f" {w} " for w in words}
                                 | {f" {w[:n]}" for w in set(words) for n in BEGINNINGS if len(w) > n})
                yield pd.DataFrame({"entry": list(found), "toxic": label, "n": list(found.values())})

    counts = sample.mapInPandas(counted, "entry string, toxic int, n bigint").groupBy("entry").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"))
    likely = counts.where((F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") * n_clean > 5 * F.col("clean") * n_toxic)) \
        .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "entry").limit(20 * ENTRIES).toPandas()
    evidence = _evidence(likely.toxic.to_numpy(float), likely.clean.to_numpy(float), n_toxic, n_clean)
    likely = likely.assign(evidence=evidence)[evidence >= MIN_EVIDENCE].sort_values(
        ["evidence", "entry"], ascending=[False, True])[:ENTRIES]
    weights = np.log((likely.toxic + 0.5) / (n_toxic + 1)) - np.log((likely.clean + 0.5) / (n_clean + 1))
    lexicon = ToxicLexicon(dict(zip(likely.entry, weights.astype(float), strict=True)))
    lexicon.exceptions = _exceptions(sample, lexicon)

    def summed(batches):
        for rows in batches:
            yield pd.DataFrame([features(*lexicon.hits(t)) for t in rows.text], columns=["a", "b", "c"]).assign(
                toxic=rows.toxic.to_numpy())

    fitted = sample.mapInPandas(summed, "a double, b double, c double, toxic int").toPandas()
    sample.unpersist()
    lexicon.scale = _logistic(fitted[["a", "b", "c"]].to_numpy(), fitted.toxic.to_numpy(float))
    return lexicon


def _exceptions(sample: DataFrame, lexicon: ToxicLexicon) -> list[str]:
    """Two-word phrases with a lexicon word that are in several clean texts and in no toxic one."""
    def phrases(batches):
        for rows in batches:
            found = Counter()
            for text, toxic in zip(rows.text, rows.toxic, strict=True):
                words = folded_words(text)
                listed = [f" {w} " in lexicon.weights for w in words]
                found.update((f"{a} {b}", toxic) for a, b in
                             {(words[i], words[i + 1]) for i in range(len(words) - 1) if listed[i] or listed[i + 1]})
            yield pd.DataFrame([(p, y, n) for (p, y), n in found.items()], columns=["phrase", "toxic", "n"])

    return [r.phrase for r in sample.mapInPandas(phrases, "phrase string, toxic int, n bigint").groupBy("phrase").agg(
        F.max("toxic").alias("toxic"), F.sum("n").alias("n")).where((F.col("toxic") == 0) & (F.col("n") >= MIN_TEXTS))
        .orderBy(F.desc("n"), "phrase").limit(EXCEPTIONS).collect()]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05) -> tuple[float, float, float]:
    """Newton steps of a logistic regression with a small penalty, which keeps separable data finite."""
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # at most ENTRIES and EXCEPTIONS

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(texts[i].as_py()) for i in range(len(texts))], pa.float64())

    return docs.withColumn("score", F.arrow_udf(scores, "double")(F.col(text))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts that may be learned from: labelled and not held out, about ``max_rows`` at most.

    Labels are chosen before the texts are read, so the join ships a bounded
    number of labels and no text is shuffled.  The result is written: it is
    read several times.
    """
    known = labels.select("doc_id", "toxic").where("toxic is not null").where(~held_out(F.col("doc_id")))
    chosen = bounded_sample(known, "doc_id", max_rows)
    return written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")


def drop_toxic(docs: DataFrame, lexicon: ToxicLexicon, text: str = "text") -> DataFrame:
    """Documents that are not predicted toxic, with the columns of ``docs``."""
    shared = score_toxicity(docs.withColumn("__row", F.struct(*(docs[f"`{c}`"] for c in docs.columns))).select(
        "__row", F.col(text).alias("__text")), lexicon, "__text")
    return shared.where("predicted = 0").select("__row.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lexicon = fit_lexicon(labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), lexicon).drop("text")
