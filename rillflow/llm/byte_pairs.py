"""Byte-pair encoding and decoding of whole texts.

A word is held as a row of parts with the merge rank of each adjacent pair beside them. The lowest
rank is found by scanning, its boundary is deleted, and the ranks next to it are refreshed. Words of
one length are handled together as matrices. Each Python worker remembers the words it has met.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.words import row_slices
from rillflow.sources.tables import read_table

# Unicode white space, as the split pattern's \s takes it.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# No token crosses the end of white space with the word after it. Without apostrophes, which can bind
# to letters, none crosses a change between letters and other signs either; the shorter pieces repeat
# more often.
PIECE = re.compile(rf"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
SHORT_PIECE = re.compile(rf"[{SPACES}]*[^\W\d_]+|[{SPACES}]*(?:(?![{SPACES}])[\W\d_])+|[{SPACES}]+")
# A space before anything but white space begins a token, so a text without other spaces can be cut at each.
OTHER_SPACE = re.compile(r" (?!\S)")
SHORT_WORD = 200
MOST_REMEMBERED = 150_000
NO_MERGE = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: printable Latin-1 characters
    for themselves, the others for characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


@dataclass
class Vocabulary:
    """Merge table and token bytes of a byte-level tokenizer."""

    tokens: list[bytes]  # by id
    byte_ids: np.ndarray
    pairs: np.ndarray  # sorted: left id * 2**32 + right id
    ranks: np.ndarray  # of each pair
    merged: np.ndarray  # id that each rank makes
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, letters = content["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        to_byte = {letter: b for b, letter in enumerate(letters)}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in ids.items():
            tokens[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, i in special.items():
            tokens[i] = token.encode()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        return cls(tokens, np.array([ids[x] for x in letters], dtype=np.int32), pairs[order], order.astype(np.int32),
                   np.array([ids[a + b] for a, b in merges], dtype=np.int32), special)

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_MERGE)

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word, as the bytes of 32-bit integers."""
        by_length: dict[int, list[bytes]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        out: dict[bytes, bytes] = {}
        for length, group in by_length.items():
            if length > SHORT_WORD:
                out |= {word: self._encode_long(word) for word in group}
                continue
            parts = self.byte_ids[np.frombuffer(b"".join(group), dtype=np.uint8).reshape(-1, length)]
            for rows, ids in self._merge(parts):
                step, flat = 4 * ids.shape[1], ids.tobytes()
                for k, row in enumerate(rows.tolist()):
                    out[group[row]] = flat[k * step:(k + 1) * step]
        return out

    def _merge(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of one length; gives the row numbers and ids of those that are done, step by step."""
        rows = np.arange(len(parts))
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows) and parts.shape[1] > 1:
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            lowest = ranks[every, at]
            done = lowest == NO_MERGE
            if done.any():
                yield rows[done], parts[done]
                rows, parts, ranks, at, lowest = (x[~done] for x in (rows, parts, ranks, at, lowest))
                every = np.arange(len(rows))
            if not len(rows):
                return
            width = parts.shape[1]
            parts[every, at] = self.merged[lowest]
            columns = np.arange(width)
            parts = parts[columns != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(rows), width - 2)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            a = at[before]
            ranks[before, a - 1] = self.rank(parts[before, a - 1], parts[before, a])
            a = at[after]
            ranks[after, a] = self.rank(parts[after, a], parts[after, a + 1])
        if len(rows):
            yield rows, parts

    def _encode_long(self, word: bytes) -> bytes:
        """The same merges in the same order for one long word, with a heap in place of the scans."""
        ids = self.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        rank_of, merged = self.rank_of, self.merged
        waiting = [(rank_of[p], i) for i, p in enumerate(a << 32 | b for a, b in zip(ids, ids[1:])) if p in rank_of]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if ids[i] < 0 or j < 0 or rank_of.get(ids[i] << 32 | ids[j]) != rank:
                continue  # one of its parts has been merged meanwhile
            ids[i], ids[j], after[i] = int(merged[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := rank_of.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(waiting, (found, a))
        return np.array([i for i in ids if i >= 0], dtype=np.int32).tobytes()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_text(text: str) -> list[str]:
    """Pieces that share no token."""
    if "\0" in text or OTHER_SPACE.search(text):
        return (PIECE if "'" in text else SHORT_PIECE).findall(text)
    return text.replace(" ", "\0 ").split("\0")


class _Encoder:
    """Encodes texts by pieces, remembering those met before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # A special token in a text is a piece of its own, known by its number.
        self.special = {i: np.int32(i).tobytes() for i in vocabulary.special.values()}
        self.find_special = re.compile("|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) or "(?!)")
        self.known: dict[str | int, bytes] = dict(self.special)

    def pieces(self, text: str) -> list[str | int]:
        out, at = [], 0
        for match in self.find_special.finditer(text):
            out += [*cut_text(text[at:match.start()]), self.vocabulary.special[match.group()]]
            at = match.end()
        return out + cut_text(text[at:]) if at else cut_text(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit integers."""
        pieces = [self.pieces(t) for t in texts]
        distinct = set().union(*pieces)
        if len(self.known) > MOST_REMEMBERED:  # keep those still in use
            self.known = self.special | {p: self.known[p] for p in distinct & self.known.keys()}
        known = self.known
        words = {p: SPLIT.findall(p) for p in distinct - known.keys()}
        new = {w: w.encode() for w in set().union(*words.values()) - known.keys()}
        ids = self.vocabulary.encode_words(list(new.values()))
        known |= {w: ids[raw] for w, raw in new.items()}
        known |= {p: b"".join([known[w] for w in split]) for p, split in words.items() if len(split) != 1}
        return [b"".join(map(known.__getitem__, text)) for text in pieces]


_encoders: dict[int, _Encoder] = {}


def _encode(vocabulary: Vocabulary, text_at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((len(vocabulary.tokens), vocabulary.pairs.tobytes()))
        encoder = _encoders.setdefault(key, _Encoder(vocabulary))  # kept for the worker's next tasks
        for batch in row_slices(batches, text_at, 1 << 20):
            ids = encoder.encode([t or "" for t in batch.column(text_at).to_pylist()])
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=names)
    return run


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Adds the token ids of each whole text, as the tokenizer file's byte-level BPE gives them.

    A special token's string in a text becomes that token. A null or empty text has no ids. A column
    named like ``ids_col`` is replaced; all others, and repeated rows, stay as they are.
    """
    docs = docs.drop(ids_col)
    schema = T.StructType([*docs.schema, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(_encode(Vocabulary.load(tokenizer), docs.columns.index(text_col), schema.names), schema)


def _decode(tokens: list[bytes], ids_at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, ids_at):
            column = batch.column(ids_at)
            ends = np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            pieces = [tokens[i] for i in column.flatten().to_numpy(zero_copy_only=False).tolist()]
            texts = [b"".join(pieces[a:b]).decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)
    return run


def decode(df: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds the text of each list of ids, special tokens included; bytes that are no valid UTF-8
    become replacement characters. A null list gives an empty text."""
    df = df.drop(text_col)
    schema = T.StructType([*df.schema, T.StructField(text_col, T.StringType())])
    return df.mapInArrow(_decode(Vocabulary.load(tokenizer).tokens, df.columns.index(ids_col), schema.names), schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of the ids and of the text decoded from them."""
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    ids = encode(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return decode(ids, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
