"""Word-wise BPE, compared with the library that defines the ids.  All texts are made up for the test."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from plumage.llm import queries, word_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = ["a", "b", "e", "th", "in", "ing", "'s", "'", "ll", " ", "  ", "\n", "\x1c", "é", "é", "ß", "İ", "Σ",
          "漢", "字", "٣", "1", "22", "<|endoftext|>", "<|startoftext|>", "<|", "😀", "‍", "\xa0", "　",
          "\x85", "-", "...", "A", "ZZ", "́", "</w>", "\0"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def content():
    with open(PATH, "rb") as file:
        return file.read()


def test_ids_and_text_match_the_library(spark, library, content):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("etaoinsrhl", k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [None, "", "ab" * 50_000, "word " * 50_000]
    docs = spark.createDataFrame(enumerate(texts), "n int, text string")
    rows = docs.select("text", word_bpe.round_trip(docs.text, content).alias("coded")).collect()
    assert len(rows) == len(texts)
    for text, coded in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(coded.ids, "<u4").tolist() == ids
        assert coded.decoded == library.decode(ids, skip_special_tokens=False)


def test_encoding_and_decoding_apart(spark, library, content):
    docs = spark.createDataFrame([("The cat's 12 hats",), (None,)], "text string")
    coded = docs.select(word_bpe.encode(docs.text, content).alias("ids"))
    texts = [r[0] for r in coded.select(word_bpe.decode(coded.ids, content)).collect()]
    ids = library.encode("The cat's 12 hats", add_special_tokens=False).ids
    assert texts == [library.decode(ids, skip_special_tokens=False), ""]


def test_trie_shares_starts():
    assert list(word_bpe.trie_paths(["to", "tea", "ten", "t"])) == [("t", 0), ("tea", 1), ("ten", 2), ("to", 1)]


def test_digests_of_documents(spark, library, tmp_path):
    rows = [(1, "Hello world", "x"), (2, None, "x"), (3, "", None), (4, "Hello world", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.word_token_ids(spark, str(tmp_path)).collect()}
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(found[doc_id]) == (doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                        hashlib.sha256(decoded.encode()).hexdigest())


def test_empty_table(spark, content):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(word_bpe.round_trip(docs.text, content)).collect() == []
