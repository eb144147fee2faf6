"""Language of a text by bit-sliced Bloom filters over character n-grams.

Every slot of the filter holds one bit per language.  An n-gram selects a few
slots, and the bits set in all of them are the languages that contain it.
The n-grams of a text are counted per language, the hits expected by chance
are taken off, and the language with most hits wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.llm.common import bounded_sample, held_out, read_table

GRAM_CHARS = 4
# Labelled texts learned from, and n-grams kept for a language, at most.
TRAINING_ROWS = 8_000
GRAMS_PER_LANGUAGE = 40_000
# An n-gram belongs to a language if it is at least this common there, against
# the language in which it is most common; this drops words quoted from others.
SHARE_OF_MOST_COMMON = 0.3
SLOT_BITS = 20
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
BLOCK = 1 << 18
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_hashes(text: str, size: int = GRAM_CHARS) -> np.ndarray | None:
    """Hashes of a text's n-grams, everything but letters as single spaces; None without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    points = np.where(letter, points, 32)[keep].astype(np.uint64)
    points = np.concatenate([[32, 32], points, [32, 32]]).astype(np.uint64)
    total = np.zeros(len(points) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + points[i:i + len(total)]
    return total ^ total >> np.uint64(29)


@dataclass
class LanguageFilters:
    languages: list[str]
    slots: np.ndarray

    def scores(self, hashes: np.ndarray) -> np.ndarray:
        """Share of the n-grams that each language contains, false positives taken off."""
        hits = np.zeros(len(self.languages))
        for low in range(0, len(hashes), BLOCK):
            masks = self.containing(hashes[low:low + BLOCK])
            hits += [np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))]
        chance = self.chance
        return np.clip((hits / len(hashes) - chance) / (1 - chance), 0, 1)

    def containing(self, hashes: np.ndarray) -> np.ndarray:
        """For every 64 languages and each n-gram: those that contain it, as bits."""
        masks = np.full((len(self.slots), len(hashes)), np.iinfo(np.uint64).max, np.uint64)
        for m in MULTIPLIERS:
            places = hashes * m >> np.uint64(64 - SLOT_BITS)
            for mask, slots in zip(masks, self.slots, strict=True):
                mask &= slots[places]
        return masks

    def __post_init__(self):
        filled = [np.count_nonzero(self.slots[i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))]
        self.chance = np.minimum((np.array(filled) / (1 << SLOT_BITS)) ** len(MULTIPLIERS), 0.999)


def fit_filters(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                max_rows: int = TRAINING_ROWS, grams: int = GRAMS_PER_LANGUAGE) -> LanguageFilters:
    """Learn filters from texts whose ``lang`` is not null: up to ``max_rows`` of them, chosen by hash of ``key``."""
    def counted(batches):
        for rows in batches:
            for language, group in rows.groupby("lang"):
                found = [h for t in group.text if (h := gram_hashes(t)) is not None]
                if found:
                    hashes, counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pd.DataFrame({"lang": language, "gram": hashes.view(np.int64), "n": counts})

    # Rows are counted without their texts, which are then read once.
    sample = bounded_sample(labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
                            .where("lang is not null"), "key", max_rows).where("text is not null")
    counts = sample.select("text", "lang").mapInPandas(counted, "lang string, gram bigint, n bigint") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    kept = counts.withColumn("rate", rate).withColumn("most", F.max("rate").over(Window.partitionBy("gram"))) \
        .where(F.col("rate") >= SHARE_OF_MOST_COMMON * F.col("most")) \
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))) \
        .where(F.col("place") <= grams).select("lang", "gram").toPandas()
    languages = sorted(kept.lang.unique())
    slots = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    for i, language in enumerate(languages):
        hashes = kept.gram[kept.lang == language].to_numpy(np.int64).view(np.uint64)
        for m in MULTIPLIERS:
            slots[i // 64, np.unique(hashes * m >> np.uint64(64 - SLOT_BITS))] |= np.uint64(1 << i % 64)
    return LanguageFilters(languages, slots)


def identify_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter gets ``und`` and 0, as does every
    text if nothing was learned.  On a tie the first language in
    alphabetical order wins, also for letters that no language contains.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # 8 MB for every 64 languages, whatever the input

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for i in range(len(texts)):
            value = texts[i].as_py()
            hashes = gram_hashes(value) if value and shared.value.languages else None
            if hashes is None:
                names.append(UNKNOWN)
                scores.append(0.0)
            else:
                by_language = shared.value.scores(hashes)
                names.append(shared.value.languages[int(by_language.argmax())])
                scores.append(float(by_language.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = docs.withColumn("__language", F.arrow_udf(predict, "struct<lang:string,score:double>")(F.col(text)))
    return found.withColumn("lang_pred", F.col("__language.lang")).withColumn("score", F.col("__language.score")) \
        .drop("__language")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the held-out fifth is not learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    filters = fit_filters(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), filters).drop("text")
