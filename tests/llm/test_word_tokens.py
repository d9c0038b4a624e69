import numpy as np
import pytest
from pyspark.sql import functions as F

from labelwise.llm import frame_of_reference, token_files, word_bpe
from labelwise.llm.word_table import WordTable, load_tokenizer, tokenizer_path
from labelwise.session import fresh_dir

#: Made-up texts with unusual white space, case and characters.
TEXTS = ["a  b", " a", "don't  's", "", None, "\n \n a  \n", "É x\u00a0 y\u3000z", "a  \x85b", "\x1c a", "word " * 3000,
         "ΣΑΣ <|endoftext|> 12,5"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, "repeated id", None), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


def test_word_ids_and_text_equal_the_tokenizer(docs):
    tokenizer = load_tokenizer(tokenizer_path(word_bpe.WORD_TOKENIZER))
    rows = word_bpe.decode(word_bpe.encode(docs)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_files_give_back_every_document_in_order(spark, docs):
    path = fresh_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    tokenizer = load_tokenizer(tokenizer_path(token_files.BYTE_TOKENIZER))
    expected = {}
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [token_files.END_ID]
        expected.setdefault(row.doc_id, []).append(ids)
    start = 0
    for row in rows:
        assert row.start == start and row.n_tokens == len(row.token_ids)
        assert row.token_ids in expected[row.doc_id]
        start += row.n_tokens
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))


def test_new_words_are_encoded_together_with_the_same_ids(monkeypatch):
    path = tokenizer_path(token_files.BYTE_TOKENIZER)
    texts = [token_files.spaced_words((t or "").encode()) for t in [*TEXTS, *(f"made {n} up{n}, w\u00f6rd{n}\n" for n in range(200))]]
    alone, together = WordTable(path), WordTable(path)
    alone.add(texts)
    calls, each = [], WordTable._each
    monkeypatch.setattr(WordTable, "_each", lambda table, words: calls.extend(words) or each(table, words))
    together.add(texts, token_files._WORD_START.match)
    assert together == alone and len(calls) < 20 < 600 < len(alone)


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert word_bpe.encode(none).count() == 0
    path = fresh_dir(spark, "test-no-token-files")
    token_files.write_token_files(none, path)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_packed_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    values = rng.integers(0, 50_000, n).astype(np.uint32)
    values[rng.random(n) < 0.05] = 2**32 - 1
    payload = frame_of_reference.pack(values)
    assert (frame_of_reference.unpack(payload) == values).all()
    assert (frame_of_reference.unpack(payload, n // 3, n // 2) == values[n // 3:n // 2]).all()
