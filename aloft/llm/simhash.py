"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint has 64 bits.  It is cut into three segments, each padded to a
23-bit word of the perfect binary Golay code, whose 4096 codewords put every
word within 3 bits of exactly one codeword.  Two segments that differ in at
most one bit share a key if one side gives its nearest codeword and the other
gives all codewords within 4 bits (one or six of them).

Fingerprints that differ in at most three bits always fall under one of:

* one segment is equal and another differs in at most one bit: the key is the
  equal segment with a codeword index of the other (33 to 34 bits);
* all three segments differ in exactly one bit: the key is three codeword
  indices (36 bits).

Every true pair therefore meets in a join on equal keys, and keys are long
enough that few others do.  The join keeps those whose distance is small
enough, and connected components of the links are the groups.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from aloft.llm.common import connected_components, read_table, written

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shingles hashed and counted at a time, which bounds the memory of a very long text.
BLOCK = 1 << 15

# Golay code: generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, 23-bit words, 12-bit indices.
GENERATOR, WORD_BITS, CHECK_BITS = 0xAE3, 23, 11
# Low bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def _remainder(word: int) -> int:
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the error of up to 3 bits, and up to five errors of 4 bits (-1: none)."""
    unit = [_remainder(1 << i) for i in range(WORD_BITS)]
    nearest, further = np.zeros(1 << CHECK_BITS, np.int64), np.full((1 << CHECK_BITS, 5), -1, np.int64)
    filled = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(5):
        for bits in combinations(range(WORD_BITS), weight):
            rest = 0
            for i in bits:
                rest ^= unit[i]
            error = sum(1 << i for i in bits)
            if weight < 4:
                nearest[rest] = error
            else:
                further[rest, filled[rest]] = error
                filled[rest] += 1
    return nearest, further


NEAREST, FURTHER = _error_patterns()
REMAINDER_LOW = np.array([_remainder(i) for i in range(1 << 12)], np.int64)
REMAINDER_HIGH = np.array([_remainder(i << 12) for i in range(1 << 11)], np.int64)


def codeword_indices(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each segment: the index of the nearest codeword, and of all within 4 bits (six columns, -1: none)."""
    rest = REMAINDER_LOW[segment & 0xFFF] ^ REMAINDER_HIGH[segment >> 12]
    one = (segment ^ NEAREST[rest]) >> CHECK_BITS
    more = np.where(FURTHER[rest] < 0, -1, (segment[:, None] ^ FURTHER[rest]) >> CHECK_BITS)
    return one, np.concatenate([one[:, None], more], axis=1)


def _crossed(*parts: np.ndarray) -> np.ndarray:
    """All combinations of the parts' columns as one number each, 12 bits a part; -1 where a part is -1."""
    keys = parts[0]
    for part in parts[1:]:
        both = (keys[:, :, None] << 12) | part[:, None, :]
        both[(keys[:, :, None] < 0) | (part[:, None, :] < 0)] = -1
        keys = both.reshape(len(keys), -1)
    return keys


def fingerprint_keys(prints: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each fingerprint for one side (0 or 1) of the pair: counts per fingerprint, flat keys."""
    bits = prints.view(np.uint64)
    segments = [(bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    one, near = zip(*map(codeword_indices, segments), strict=True)
    one = [x[:, None] for x in one]
    # Which side lists all near codewords is chosen so that the two sides give about as many keys.
    columns = [_crossed(one[0], near[1], near[2]) if side == 0 else _crossed(near[0], one[1], one[2])]
    kind = 1
    for equal in range(3):
        for other in range(3):
            if other != equal:
                keys = _crossed(segments[equal][:, None], one[other] if side == 0 else near[other])
                columns.append(np.where(keys < 0, -1, keys | kind << 40))
                kind += 1
    keys = np.concatenate(columns, axis=1)
    valid = keys >= 0
    return valid.sum(1), keys[valid]


def _keys_udf(side: int):
    def keys(prints: pa.Array) -> pa.Array:
        counts, flat = fingerprint_keys(prints.to_numpy(zero_copy_only=False).astype(np.int64), side)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return F.arrow_udf(keys, ArrayType(LongType()))


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle counts as often as it occurs.  A bit is 1 if it is 1 in over half
    of the shingles' XXH64 hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = words[start:min(n, start + BLOCK) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False)) \
            if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     output: str = "simhash") -> DataFrame:
    """Add the 64-bit SimHash of each whole text (0 where the text is null or has no words)."""
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return docs.withColumn(output, F.arrow_udf(prints, LongType())(F.col(text)))


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of the ids of different fingerprints at ``max_bits`` or fewer differing bits.

    ``classes`` has one row ``(simhash, id)`` per distinct fingerprint.  Spark judges
    the key lists by the size of ``classes``, which is far smaller, so they
    are merged: a broadcast of them would fill the driver's memory.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys cover up to 3 differing bits")
    left, right = (classes.select(F.col("simhash").alias(f"{x}_print"), F.col("id").alias(x),
                                  F.explode(_keys_udf(i)("simhash")).alias("key")) for i, x in enumerate("ab"))
    close = F.bit_count(F.col("a_print").bitwiseXOR(F.col("b_print"))) <= max_bits
    return left.join(right.hint("merge"), (left["key"] == right["key"]) & (F.col("a_print") < F.col("b_print")) & close) \
        .select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` and ``component_id``, the smallest id of its group.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and a group is everything reachable by links.  Equal
    fingerprints are merged before any pairing, so thousands of copies cost
    one entry.  Texts that are null, empty or blank have fingerprint 0 and
    are linked with each other.  Rows with a null id keep a null group.
    Repeated ids are kept as they are; other columns are ignored.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = written(with_fingerprint(prints, "text", shingle_words).select("doc_id", "simhash"), "simhash")
    classes = written(prints.groupBy("simhash").agg(F.min("doc_id").alias("id")).where("id is not null"),
                      "simhash-classes")
    groups = connected_components(fingerprint_links(classes, max_bits), "a", "b", "simhash-links")
    labelled = classes.join(groups.hint("merge"), classes["id"] == groups["node"], "left").select(
        "simhash", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labelled.hint("merge"), "simhash", "left").select(
        "doc_id", "simhash", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep of each near-duplicate group the document with the smallest id, with all its columns.

    Rows with a null id belong to no group and stay.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped.hint("merge"), docs[doc_id] == dropped["__dropped"], "left_anti")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash group of every document, with the fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
