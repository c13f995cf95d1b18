"""Language identification by compression.

Each language has a raw-content zstandard dictionary of sample text. A text is compressed with every
dictionary, and the language whose dictionary makes it smallest wins. A narrow win over the next
language marks the text as rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.words import row_slices
from rillflow.sources.tables import read_table

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
SAMPLE_DOCS = 200  # per language, about
DICTIONARY_BYTES = 48 << 10
BLOCK_BYTES = 2000  # compressed on its own, so that a long text can't serve as its own dictionary
MIN_MARGIN = 0.003
SETTINGS = {"window_log": 17, "chain_log": 16, "hash_log": 15, "search_log": 3, "min_match": 4, "target_length": 16,
            "strategy": zstandard.STRATEGY_LAZY, "write_content_size": False, "write_dict_id": False}


def letters_only(text: str) -> bytes:
    """The text's words in lower case; digits, signs and line breaks say little about a language."""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode()


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> list[tuple[str, bytes]]:
    """Dictionary text per language, most frequent language first.

    Fitted on about ``SAMPLE_DOCS`` labelled documents per language, picked by a hash of their id, of
    which at most ``DICTIONARY_BYTES`` are taken. Rows without a label or text are left out.
    """
    labelled = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[lang_col].alias("lang")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))])[F.col("lang")]
    place = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5  # evenly spread from 0 to 1
    picked = labelled.withColumn("place", place).where(F.col("place") <= share)
    picked = picked.select("lang", F.substring("text", 1, DICTIONARY_BYTES).alias("text"), "place")
    samples: dict[str, bytes] = defaultdict(bytes)
    for row in sorted(picked.collect(), key=lambda r: (r.place, r.text)):
        if len(samples[row.lang]) < DICTIONARY_BYTES:
            samples[row.lang] += b" " + letters_only(row.text)
    return [(lang, samples[lang][:DICTIONARY_BYTES]) for lang in sorted(samples, key=lambda x: (-counts[x], x))]


class Classifier:
    def __init__(self, samples: list[tuple[str, bytes]]):
        settings = zstandard.ZstdCompressionParameters(**SETTINGS)
        self.compressors = []
        for lang, sample in samples:
            dictionary = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)))

    def predict(self, text: str | None, min_margin: float) -> tuple[str, float, bool]:
        """Language, share of bytes saved over the next language, and whether the text is rejected."""
        words = letters_only(text or "")
        if not self.compressors or not any(map(str.isalpha, text or "")):  # numerals such as a half are no letters
            return UNKNOWN, 0.0, True
        blocks = [words[i:i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for _, c in self.compressors]
        best = min(sizes)
        lang = self.compressors[sizes.index(best)][0]
        if len(sizes) == 1:
            return lang, 1.0, False
        following = sorted(sizes)[1]
        # One byte more decides for a short text, which is too short to show a narrow margin.
        return lang, (following - best) / following, following - best + 1 <= min_margin * following


def _predict(samples: list[tuple[str, bytes]], min_margin: float, text_at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(samples)
        for batch in row_slices(batches, text_at):
            lang, score, rejected = zip(*(classifier.predict(t, min_margin) for t in batch.column(text_at).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang), pa.array(score), pa.array(rejected)], names=names)
    return run


def identify_language(docs: DataFrame, samples: list[tuple[str, bytes]], min_margin: float = MIN_MARGIN,
                      text_col: str = "text", prefix: str = "") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``rejected``, which replace columns of that name. Their names
    start with ``prefix``.

    ``samples`` come from ``learn_languages``. Whole texts are used; nothing but the text decides. A
    text that is null or has no letter is ``und`` and rejected. Equal sizes go to the language that
    was more frequent in learning. Repeated rows get equal results.
    """
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "rejected": T.BooleanType()}
    docs = docs.drop(*(prefix + c for c in added))
    schema = T.StructType([*docs.schema, *(T.StructField(prefix + c, t) for c, t in added.items())])
    return docs.mapInArrow(_predict(samples, min_margin, docs.columns.index(text_col), schema.names), schema)


def held_out(doc_id: F.Column) -> F.Column:
    """A fixed quarter of the documents, kept from learning to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language and score, learned from the documents not held out."""
    docs = read_table(spark, folder, "documents")
    samples = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
