import os
import random

from tokenizers import Tokenizer

from rillflow.llm.byte_pairs import SHORT_WORD, Vocabulary, _Encoder, decode, document_tokens, encode, tokenizer_file
from rillflow.sources.tables import read_table

PATH = tokenizer_file("byte_bpe_50k.json")


def test_random_texts_match_the_library():
    rng = random.Random(5)
    library, encoder = Tokenizer.from_file(PATH), _Encoder(Vocabulary.load(PATH))
    letters = list("  \n\t\r\v\x1c\x85\xa0  　'''stremvd<|>AbÉßçñ0123.,-—日本語😀́²") + ["the", "ing", " and", "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(4000)]
    texts += ["a" * n for n in (SHORT_WORD, SHORT_WORD + 1, 5000)] + ["".join(rng.choices("etaoinshr", k=n)) for n in (199, 200, 201, 3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert list(memoryview(ids).cast("i")) == library.encode(text, add_special_tokens=False).ids, text


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "y"), (2, "Hello, <|endoftext|> world  \n", None), (3, "word " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, decoded STRING")
    out = decode(encode(docs, PATH), PATH).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in out) == sorted((d or 0, t or "") for d, t, _ in rows)
    assert decode(encode(docs.limit(0), PATH), PATH).count() == 0
    broken = spark.createDataFrame([([220, 169],)], "ids ARRAY<INT>")  # a part of a character
    library = Tokenizer.from_file(PATH)
    assert decode(broken, PATH).first().decoded == library.decode([220, 169], skip_special_tokens=False)


def test_whole_table_round_trip(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    library = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    want = {d: len(library.encode(t, add_special_tokens=False).ids) for d, t in texts.items()}
    out = document_tokens(spark, folder).collect()
    assert {r.doc_id: r.n_tokens for r in out} == want
    import hashlib
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in out)
    assert all(r.ids_sha256 == hashlib.sha256(",".join(map(str, library.encode(texts[r.doc_id], add_special_tokens=False).ids)).encode()).hexdigest() for r in out)
