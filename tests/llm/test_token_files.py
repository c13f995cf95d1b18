import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillflow.llm import token_files
from rillflow.llm.byte_pairs import tokenizer_file
from rillflow.llm.token_files import document_token_files, from_planes, read_token_files, to_planes, write_token_files
from rillflow.sources.tables import read_table

PATH = tokenizer_file("word_bpe_49k.json")


@pytest.mark.parametrize("bits", [True, False])
def test_planes_round_trip(bits):
    rng = np.random.default_rng(3)
    for ids in ([], [0], [1, 2, 3], rng.integers(0, 49408, 65536), rng.integers(0, 1 << 32, 777)):
        ids = np.array(ids, dtype=np.uint32)
        assert (from_planes(len(ids), to_planes(ids, bits), bits) == ids).all()


def test_words_match_the_library():
    rng, library = random.Random(1), Tokenizer.from_file(PATH)
    letters = list("  \n\t\x1c\x85\xa0　'sÁÉİǅΣß1²,-<|>é́日😀̈") + ["<|endoftext|>", "Don't", "THE"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    with open(PATH, encoding="utf-8") as file:
        found = token_files._word_ids(file.read(), texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def plain(rows):
    library, start, out = Tokenizer.from_file(PATH), 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        out.append((doc, start, ids))
        start += len(ids)
    return out


@pytest.mark.parametrize("bits", [True, False])
def test_odd_rows(spark, tmp_path, bits):
    rows = [(7, "seven words"), (None, "no id"), (-3, None), (5, ""), (5, ""), (6, "Long text " * 300_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id BIGINT, text STRING, first INT").repartition(3)
    write_token_files(docs, str(tmp_path / "ids"), PATH, bits=bits)
    got = [(r.doc_id, r.start, r.ids) for r in read_token_files(spark, str(tmp_path / "ids"), bits).collect()]
    assert sorted(got, key=lambda r: r[1]) == plain(rows)
    write_token_files(docs.limit(0), str(tmp_path / "none"), PATH)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    want = {d: (s, len(ids), zlib.crc32(np.array(ids, "<u4"))) for d, s, ids in plain(rows)}
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_token_files(spark, folder).collect()} == want
