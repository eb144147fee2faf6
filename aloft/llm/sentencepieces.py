"""SentencePiece encoding and decoding of whole texts, one trie walk per set of words.

Spaces are marked with U+2581 and a text falls into marked words, which no
piece crosses.  The distinct words of a slice of documents are sorted and
walked like a trie, depth first: for every prefix the best last piece is
kept, and the next word goes on from the prefix it shares with the one before.
For a unigram model "best" is the highest sum of scores (Viterbi).  For a
byte-pair model it is the only piece that merging would have left at the end
of that prefix, so the ids are those that merging gives.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm.common import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
MODEL_FILE = "piece_bpe_32k.model"
# Characters walked together, and words, prefixes and piece pairs remembered, per task.
SLICE_CHARS = 1_000_000
REMEMBERED = 500_000


class Prefix(dict):
    """What merging can still change about a prefix.  By next character: the longer prefix.

    ``begun`` lists the pieces that have begun but not ended, the longest first, each with the piece before it.  It is
    one string, parted by spaces, which no marked word holds: a task remembers very many prefixes.
    """

    __slots__ = ("table", "begun", "length")

    def __init__(self, table: PieceTable, begun: str):
        super().__init__()
        self.table, self.begun = table, begun
        # Of the last piece, which comes last in the list, before a piece that has not begun.
        self.length = len(begun) - begun.rindex(" ") - 1

    def __missing__(self, char: str) -> Prefix:
        table, fields = self.table, self.begun.split(" ")
        begun = [(part + char, before) for part, before in zip(fields[::2], fields[1::2], strict=True)]
        # An unknown character is a piece of its own, spelled in bytes.
        piece = next((part for part, before in begun if part in table.pieces and table.follows(before, part)), char)
        longer = [f"{part} {before}" for part, before in begun if part in table.ending]
        grown = self[char] = table.prefix(" ".join([*longer, f" {piece}"]))
        return grown


class PieceTable:
    """Pieces, scores and byte pieces of a SentencePiece model; small enough to ship to every task."""

    def __init__(self, pieces: dict[str, int], scores: list[float], byte_ids: list[int], merges: bool):
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece spans two words")
        self.pieces, self.scores, self.byte_ids, self.merges = pieces, scores, byte_ids, merges
        self.as_bytes = [b""] * len(scores)
        for piece, i in pieces.items():
            self.as_bytes[i] = piece.encode()
        for value, i in enumerate(byte_ids):
            self.as_bytes[i] = bytes([value])
        self.joined: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.prefixes: dict[str, Prefix] = {}
        # By beginning of a piece: lengths of the pieces that end it, the longest first (filled when first needed).
        self.ending: dict[str, tuple[int, ...] | None] = {piece[:n]: None for piece in pieces for n in range(len(piece) + 1)}

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Read a model file; its whole-number scores tell a byte-pair model from a unigram model."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte pieces, so not every text could be encoded")
        scores = [model.get_score(i) for i in ids]
        return cls({model.id_to_piece(i): i for i in plain}, scores, byte_ids, all(s == int(s) for s in scores))

    def merged(self, text: str) -> list[str]:
        """Pieces of a short string by merging: the best-scored neighbours first, the leftmost on ties."""
        parts = list(text)
        while True:
            options = [(-self.scores[self.pieces[p]], i) for i in range(len(parts) - 1)
                       if (p := parts[i] + parts[i + 1]) in self.pieces]
            if not options:
                return parts
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``before`` and ``piece`` side by side."""
        key = (before, piece)
        if key not in self.joined:
            if len(self.joined) > REMEMBERED:
                self.joined.clear()
            self.joined[key] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return self.joined[key]

    def prefix(self, begun: str) -> Prefix:
        if begun not in self.prefixes:
            self.prefixes[begun] = Prefix(self, begun)
        return self.prefixes[begun]

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each distinct word as packed 32-bit numbers."""
        if len(self.prefixes) > REMEMBERED:
            self.prefixes = {}
        # For each prefix: length of its last piece, and for merging its state, else its score and its longest
        # ending that begins a piece.
        found, lengths, states, scores, endings, last = {}, [0], [self.prefix(" ")], [0.0], [""], ""
        for word in sorted(words):
            shared, most = 0, min(len(last), len(word))
            while shared < most and last[shared] == word[shared]:
                shared += 1
            del lengths[shared + 1:], states[shared + 1:], scores[shared + 1:], endings[shared + 1:]
            if self.merges:
                state = states[-1]
                for char in word[shared:]:
                    state = state[char]
                    states.append(state)
                    lengths.append(state.length)
            for end in range(shared + 1, len(word) + 1) if not self.merges else ():
                ending = endings[-1] + word[end - 1]
                while ending not in self.ending:
                    ending = ending[1:]
                endings.append(ending)
                score, length = self._last_piece(word, end, ending, scores)
                scores.append(score)
                lengths.append(length)
            ids, end = [], len(word)
            while end:
                start = end - lengths[end]
                piece = self.pieces.get(word[start:end])
                if piece is not None:
                    ids.append(piece)
                else:
                    ids.extend(self.byte_ids[b] for b in reversed(word[start:end].encode()))
                end = start
            ids.reverse()
            found[word], last = array("i", ids).tobytes(), word
        return found

    def _last_piece(self, word: str, end: int, ending: str, scores: list[float]) -> tuple[float, int]:
        """Score of the prefix that ends at ``end`` and length of its last piece, by the highest sum of scores."""
        pieces = self.pieces
        best = (scores[end - 1] - 1e6, 1)  # an unknown character, spelled in bytes
        fitting = self.ending[ending]
        if fitting is None:
            fitting = self.ending[ending] = tuple(n for n in range(len(ending), 0, -1) if ending[-n:] in pieces)
        for length in fitting:
            start = end - length
            best = max(best, (scores[start] + self.scores[pieces[word[start:end]]], length))
        return best


def encode_texts(table: PieceTable, texts: list[str | None]) -> list[np.ndarray | None]:
    """Ids of each text.  The table remembers words; when it is full, those of this call stay."""
    words = [None if t is None else WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    used = set().union(*filter(None, words))
    new = used.difference(table.known)
    if len(table.known) + len(new) > REMEMBERED:
        table.known = {w: table.known[w] for w in used if w in table.known}
    table.known.update(table.encode_words(list(new)))
    ids = table.known.__getitem__
    return [None if ws is None else np.frombuffer(b"".join(map(ids, ws)), np.int32) for ws in words]


def _as_lists(rows: list[np.ndarray | None]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([0 if r is None else len(r) for r in rows])]).astype(np.int32)
    values = pa.array(np.concatenate([np.zeros(0, np.int32), *[r for r in rows if r is not None]]))
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([r is None for r in rows], pa.bool_()))


def _slices(batches):
    """Texts of the batches in runs of about ``SLICE_CHARS`` characters, which bounds a task's memory."""
    for texts in batches:
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < len(texts):
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + SLICE_CHARS, "right")))
            yield texts[low:high].to_pylist()
            low = high


def decode_ids(as_bytes: list[bytes], ids: np.ndarray | None) -> str | None:
    """Text of one list of ids."""
    if ids is None:
        return None
    return b"".join(map(as_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encode(docs: DataFrame, model_path: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the piece ids of each whole text; null stays null and an empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceTable.load(model_path))  # as large as the model file

    def ids(batches):
        for texts in _slices(batches):
            yield _as_lists(encode_texts(shared.value, texts))

    return docs.withColumn(output, _iterating(ids, "array<int>")(F.col(text)))


def decode(tokens: DataFrame, model_path: str, token_ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text of each list of ids.

    It equals the text that was encoded, except that U+2581 in a text comes
    back as a space.  Null lists give null; bytes that are no valid UTF-8, which
    an encoded text never has, become U+FFFD.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(PieceTable.load(model_path).as_bytes)

    def texts(batches):
        for lists in batches:
            yield pa.array([decode_ids(shared.value, row.values.to_numpy() if row.is_valid else None) for row in lists],
                           pa.string())

    return tokens.withColumn(output, _iterating(texts, "string")(F.col(token_ids)))


def _iterating(function, result_type: str):
    """An Arrow function over the batches of a partition."""
    from collections.abc import Iterator

    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, result_type)


def model_path(folder: str | None = None) -> str:
    """The default model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def tokenize(docs: DataFrame, path: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``exact``: whether decoding gives the text back.

    A text is encoded and decoded by the same worker, so its ids travel once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceTable.load(path or model_path()))  # as large as the model file

    def round_trip(batches):
        for texts in _slices(batches):
            rows = encode_texts(shared.value, texts)
            exact = [decode_ids(shared.value.as_bytes, ids) == t for ids, t in zip(rows, texts, strict=True)]
            yield pa.StructArray.from_arrays([_as_lists(rows), pa.array(exact, pa.bool_())], ["token_ids", "exact"])

    tokens = _iterating(round_trip, "struct<token_ids:array<int>,exact:boolean>")(F.col(text))
    return docs.select(F.col(doc_id).alias("doc_id"), tokens.alias("t")).select(
        "doc_id", "t.token_ids", F.size("t.token_ids").alias("n_tokens"), "t.exact")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return tokenize(read_table(spark, tables_dir, "documents"))
