"""Token ids as compressed binary tables.

Ids are cut into blocks of a fixed size. Each block is transposed into byte planes (all lowest bytes,
then all second bytes, ...) or bit planes, and each plane is compressed with zstandard: the upper
planes hold few distinct values and shrink far more than mixed bytes would. Blocks form segments of
whole documents. A segment row also holds its documents' ids and lengths and its first id's number,
so these columns are the index with which a reader finds a document without reading planes.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillflow.llm.byte_pairs import SPACES, tokenizer_file
from rillflow.llm.packed import as_id, with_id
from rillflow.llm.words import row_slices
from rillflow.session import work_dir
from rillflow.sources.tables import read_table

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
MOST_REMEMBERED = 300_000
ENCODED_AT_ONCE = 5000
WORD = re.compile(rf"[^{SPACES}]+")
# Lower case of a text is that of its words, and str.split finds these, without special tokens ("<"), letters
# that change by context and control characters that only Python takes as white space.
NOT_SPLIT = "<İΣ\x1c\x1d\x1e\x1f"
# Letters and other signs never share a token; this holds for lower-case, composed text without the
# characters of NOT_PLAIN, which bind to letters, change by context or mark special tokens.
SHORT_WORD = re.compile(rf"[^\W\d_]+|(?:(?![{SPACES}])[\W\d_])+")
NOT_PLAIN = re.compile("['<İΣ]")
LETTERS = re.compile("[a-zà-öø-ÿ]+")
SCHEMA = ("part INT, segment INT, first BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<INT>, "
          "blocks ARRAY<STRUCT<ids: INT, planes: ARRAY<BINARY>>>")
_known: dict[str, dict[str, bytes]] = {}


@lru_cache(maxsize=1)
def _library(tokenizer: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and for each id whether it ends a word."""
    library = Tokenizer.from_str(tokenizer)
    last = np.zeros(library.get_vocab_size(), dtype=bool)
    suffix = library.model.end_of_word_suffix
    last[[i for token, i in library.get_vocab().items() if token.endswith(suffix)]] = True
    return library, last


def to_planes(ids: np.ndarray, bits: bool, level: int = 3) -> list[bytes]:
    """One block's compressed planes, lowest first; as many as its largest id needs."""
    compress = zstandard.ZstdCompressor(level=level).compress
    width = max(1, int(ids.max(initial=0)).bit_length())
    rows = np.ascontiguousarray(ids.astype("<u4")).view(np.uint8).reshape(-1, 4)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")[:, :width]
        return [compress(np.packbits(p).tobytes()) for p in rows.T]
    return [compress(p.tobytes()) for p in rows[:, :(width + 7) // 8].T]


def from_planes(count: int, planes: list[bytes], bits: bool) -> np.ndarray:
    raw = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), dtype=np.uint8) for p in planes]
    rows = np.zeros((count, 32 if bits else 4), dtype=np.uint8)
    for i, plane in enumerate(raw):
        rows[:, i] = np.unpackbits(plane, count=count) if bits else plane
    return (np.packbits(rows, axis=1, bitorder="little") if bits else rows).view("<u4").reshape(-1)


def _words(text: str) -> list[str]:
    """What stands between white space."""
    if any(c in text for c in NOT_SPLIT) or not unicodedata.is_normalized("NFC", text):
        return WORD.findall(text)
    return text.lower().split()


def _parts(word: str) -> list[str]:
    """Parts of a word that share no token; they repeat more often than words with their punctuation."""
    if NOT_PLAIN.search(word) or not unicodedata.is_normalized("NFC", word):
        return [word]
    return SHORT_WORD.findall(word.lower())


def _word_ids(tokenizer: str, texts: list[str | None]) -> list[bytes]:
    """The ids of each text. The tokenizer folds case, drops white space and splits there, so each
    distinct word is encoded once and remembered by the worker."""
    known = _known.setdefault(tokenizer, {})
    words = [_words(t or "") for t in texts]
    distinct = set().union(*words)
    if len(known) > MOST_REMEMBERED:  # keep those still in use
        kept = {w: known[w] for w in distinct & known.keys()}
        known.clear()
        known |= kept
    new = distinct - known.keys()
    letters = set(filter(LETTERS.fullmatch, new))
    parts = {w: _parts(w) for w in new - letters}
    new = list(letters.union(*parts.values()) - known.keys())
    if new:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        library, last = _library(tokenizer)
        single = [w for w in new if LETTERS.fullmatch(w)]
        for i in range(0, len(single), ENCODED_AT_ONCE):
            # Letters alone are one word to the tokenizer too, and a word's last token is marked as such.
            some = single[i:i + ENCODED_AT_ONCE]
            ids = np.array(library.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = [0, *(4 * (np.flatnonzero(last[ids]) + 1)).tolist()]
            ids = ids.tobytes()
            known |= {w: ids[a:b] for w, a, b in zip(some, cuts[:-1], cuts[1:], strict=True)}
        rest = [w for w in new if w not in known]
        for i in range(0, len(rest), ENCODED_AT_ONCE):
            some = rest[i:i + ENCODED_AT_ONCE]
            for word, found in zip(some, library.encode_batch_fast(some, add_special_tokens=False)):
                known[word] = np.array(found.ids, dtype="<u4").tobytes()
    known |= {w: b"".join([known[p] for p in some]) for w, some in parts.items() if len(some) > 1 or some[0] != w}
    return [b"".join(map(known.__getitem__, text)) for text in words]


def _write(tokenizer: str, end_id: int, bits: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, ids, size = [], [], 0
        end = np.array([end_id], dtype="<u4").tobytes()
        arrow = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int32())),
                           ("blocks", pa.list_(pa.struct([("ids", pa.int32()), ("planes", pa.list_(pa.binary()))])))])

        def row() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), dtype="<u4")
            blocks = [flat[i:i + BLOCK_IDS] for i in range(0, len(flat), BLOCK_IDS)]
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "first": first, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in ids],
                "blocks": [{"ids": len(b), "planes": to_planes(b, bits)} for b in blocks]}], schema=arrow)

        for batch in row_slices(batches, 1):
            for doc, found in zip(batch.column(0).to_pylist(), _word_ids(tokenizer, batch.column(1).to_pylist())):
                doc_ids.append(doc)
                ids.append(found + end)
                size += len(ids[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield row()
                    segment, first, doc_ids, ids, size = segment + 1, first + size, [], [], 0
        if doc_ids:
            yield row()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, bits: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes whole texts and writes them to the new folder ``path`` in ascending order of id.

    Each document's ids end with ``end_id``. A null text counts as empty, a null id as the smallest.
    Repeated rows are written as often as they occur. Only the id and the text are written. The
    tokenizer must split at white space and drop it.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    ordered = with_id(docs, id_col, text_col).repartitionByRange("doc").sortWithinPartitions("doc")
    ordered.mapInArrow(_write(content, end_id, bits), SCHEMA).write.option("compression", "none").parquet(path)


def _read(bits: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.concatenate([from_planes(b["ids"], b["planes"], bits) for b in row["blocks"]]).astype(np.int32)
                offsets = np.cumsum([0, *row["lengths"]])
                starts = row["offset"] + row["first"] + offsets[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))], names=["doc_id", "start", "ids"])
    return run


def read_token_files(spark: SparkSession, path: str, bits: bool = False) -> DataFrame:
    """Each written document's ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    segments = spark.read.schema(SCHEMA).parquet(path)
    # One row for each file's part.
    parts = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    found = segments.join(F.broadcast(offsets), "part").mapInArrow(_read(bits), "doc_id BIGINT, start BIGINT, ids ARRAY<INT>")
    return found.withColumn("doc_id", as_id(F.col("doc_id")))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        flat, offsets = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy()
        offsets = offsets - offsets[0]
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files and reads them back: place, length and CRC-32 of each one's ids."""
    path = work_dir(spark, "token-ids")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer or tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")
