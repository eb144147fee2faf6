"""Token counts of whole texts without building any token.

A byte-pair vocabulary with word ends is compiled into a deterministic
transducer.  It reads the bytes of a word and each transition says by how many
tokens the best spelling of the word so far grows.  A state holds what merging
could still change: the pieces that have begun but not ended, with the piece
before each of them.  States are worked out when first met.

Long texts are cut into chunks.  What a chunk does depends on the state before
it only up to its first word end, so each chunk has a small map from the state
before to the state and count after it.  Maps are composed in pairs, as in a
parallel prefix scan.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm.common import iterator_udf, read_table, text_slices
from aloft.llm.token_alignment import byte_alphabet

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
TOKEN_LIMIT = 2048
SLICE_BYTES = 1_000_000
CHUNK_SYMBOLS = 65_536
# States kept between slices; beyond it the transducer starts afresh, which bounds its memory.
MAX_STATES = 200_000
# A symbol is a byte, plus this number for the last byte of a word.
LAST = 256
SPACE, LETTER, DIGIT, OTHER = range(4)


def character_kinds() -> np.ndarray:
    """For every code point, whether words see it as space, letter, number or other sign."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        group = unicodedata.category(char)[0]
        if group == "L":
            kinds[code] = LETTER
        elif group == "N":
            kinds[code] = DIGIT
        elif group == "Z" or char in "\t\n\v\f\r\x85":
            kinds[code] = SPACE
    return kinds


class State(dict):
    """Transitions by symbol: the next state and the number of tokens it adds, which may be negative."""

    def __init__(self, transducer: Transducer, begun: tuple[tuple[str, str, int], ...]):
        super().__init__()
        self.transducer, self.begun = transducer, begun

    def __missing__(self, symbol: int) -> tuple[State, int]:
        move = self[symbol] = self.transducer.move(self.begun, chr(symbol))
        return move


class ChunkMap(NamedTuple):
    """What a chunk of symbols does to any state before it."""

    head: list[int]  # symbols up to the first word end, whose count depends on the state before
    ended: bool  # whether there is such an end
    count: int  # tokens after the head
    state: State | None  # state after the chunk, if it has a word end


class Transducer:
    """Counts the tokens of a ``tokenizer.json`` file with byte-level pieces and word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["end_of_word_suffix"] != WORD_END:
            raise ValueError("the vocabulary doesn't mark the ends of words")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        alphabet = byte_alphabet()

        def symbols(piece: str) -> str:
            word = piece.removesuffix(WORD_END)
            codes = [alphabet[c] for c in word]
            if len(word) < len(piece):
                codes[-1] += LAST
            return "".join(map(chr, codes))

        self.ranks = {tuple(map(symbols, pair)): rank for rank, pair in enumerate(model["merges"])}
        self.pieces = {a + b for a, b in self.ranks} | set(map(chr, range(2 * LAST)))
        self.prefixes = {piece[:n] for piece in self.pieces for n in range(1, len(piece))}
        self.kinds = character_kinds()
        self.reset()

    def __getstate__(self) -> dict:
        """Only the vocabulary travels to the tasks; each works out the states it needs."""
        return {k: v for k, v in self.__dict__.items() if k not in ("neighbours", "states", "start")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.reset()

    def reset(self) -> None:
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, State] = {}
        self.start = self.state((("", "", 0),))

    def state(self, begun: tuple[tuple[str, str, int], ...]) -> State:
        if begun not in self.states:
            self.states[begun] = State(self, begun)
        return self.states[begun]

    def merged(self, text: str) -> list[str]:
        """Pieces of a short string by merging: the first-ranked pair first, the leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``before`` and ``piece`` side by side."""
        key = (before, piece)
        if key not in self.neighbours:
            self.neighbours[key] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return self.neighbours[key]

    def move(self, begun: tuple[tuple[str, str, int], ...], symbol: str) -> tuple[State, int]:
        """One transition.  ``begun`` lists begun pieces, the longest first, each with the piece before it and how
        many tokens there were then, against now; only one of them can end here."""
        piece, added = next((part + symbol, count + 1) for part, before, count in begun
                            if part + symbol in self.pieces and self.follows(before, part + symbol))
        if ord(symbol) >= LAST:
            return self.start, added
        longer = [(part + symbol, before, count - added) for part, before, count in begun if part + symbol in self.prefixes]
        return self.state((*longer, ("", piece, 0))), added

    @staticmethod
    def run(state: State, symbols: list[int]) -> tuple[State, int]:
        count = 0
        for symbol in symbols:
            state, added = state[symbol]
            count += added
        return state, count

    def chunk_map(self, symbols: list[int]) -> ChunkMap:
        end = next((i + 1 for i, symbol in enumerate(symbols) if symbol >= LAST), 0)
        if not end:
            return ChunkMap(symbols, False, 0, None)
        state, count = self.run(self.start, symbols[end:])
        return ChunkMap(symbols[:end], True, count, state)

    def composed(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together; it is associative."""
        if not first.ended:
            return ChunkMap(first.head + second.head, second.ended, second.count, second.state)
        state, count = self.run(first.state, second.head)
        return ChunkMap(first.head, True, first.count + count + second.count, second.state if second.ended else state)

    def count(self, symbols: list[int], chunk: int = CHUNK_SYMBOLS) -> int:
        """Tokens of a sequence of whole words."""
        maps = [self.chunk_map(symbols[i:i + chunk]) for i in range(0, len(symbols), chunk)]
        while len(maps) > 1:
            pairs = [self.composed(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs):]
        return sum(self.run(self.start, m.head)[1] + m.count for m in maps)


def lowered(text: str) -> str:
    """Composed characters in lower case, each by itself: a final sigma is an ordinary one."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def word_symbols(texts: list[str], kinds: np.ndarray) -> list[list[int]]:
    """Bytes of the words in each text, the last byte of each word marked.

    A word is a run of letters, one digit, a run of other signs, or one of
    's 't 'm 'd 're 've 'll where no other sign stands before it.
    """
    joined = "\n".join([*texts, ""]) or "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = kinds[codes]
    ends = np.append(kind[:-1] != kind[1:], True) | (kind == DIGIT)
    quotes = np.flatnonzero(codes[:-1] == ord("'"))
    quotes = quotes[kind[quotes - 1] != OTHER]
    after, then = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
    one = np.isin(after, [ord(c) for c in "stmd"])
    two = np.isin(after.astype(np.int64) << 32 | then, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    ends[quotes[one | two]] = False
    ends[quotes[one] + 1] = True
    ends[quotes[two] + 2] = True
    sizes = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF)
    last_bytes = np.cumsum(sizes) - 1
    symbols = np.frombuffer(joined.encode(), np.uint8).astype(np.int64)
    symbols[last_bytes[ends]] += LAST
    kept = np.repeat(kind != SPACE, sizes)
    before = np.concatenate([[0], np.cumsum(kept)])
    bounds = before[last_bytes[np.cumsum([len(t) + 1 for t in texts]) - 1] + 1].tolist() if texts else []
    words = symbols[kept].tolist()
    return [words[low:high] for low, high in zip([0, *bounds], bounds)]


def count_tokens(transducer: Transducer, texts: list[str | None]) -> list[int]:
    """Number of tokens of each text; a special token's own string counts as one."""
    clean, counts = [], []
    for text in texts:
        text, special = transducer.special.subn("\n", text) if text and "<" in text else (text or "", 0)
        clean.append(lowered(text))
        counts.append(special)
    return [n + transducer.count(symbols) for n, symbols in zip(counts, word_symbols(clean, transducer.kinds), strict=True)]


def with_token_counts(docs: DataFrame, path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, as the vocabulary in ``path`` splits it.

    Null and empty texts have none.  A column named ``output`` is replaced; all others stay.
    Letters that are newer than Python's Unicode tables count as other signs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Transducer(path))  # as large as the vocabulary file

    def counts(batches):
        transducer = shared.value
        for batch in batches:
            for texts in text_slices(batch, SLICE_BYTES):
                yield pa.array(count_tokens(transducer, texts), pa.int64())
                if len(transducer.states) > MAX_STATES:
                    transducer.reset()

    return docs.withColumn(output, iterator_udf(counts, "bigint")(F.col(text)))


def document_token_counts(spark: SparkSession, tables_dir: str, path: str | None = None,
                          limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit`` holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return counted.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
