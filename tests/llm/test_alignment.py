"""Token alignment, compared with a walk over both token sequences.  All texts are made up for the test."""

import functools
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from plumage.llm import alignment, queries

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = ["a", "b", "e", "th", "in", "ing", "'s", "'", " ", " ", "  ", "   ", "\n", "\n\n", "\t", "\x1c", "é", "ß",
          "漢", "字", "٣", "1", "22", "<|endoftext|>", "<s>", "<0x0A>", "😀", "‍", "\xa0", "　", "\x85", "-",
          "...", "ZZ", "\0", "The", "hello", "aaaa", "\r\n", ";\r", "ﬁ"]


@pytest.fixture(scope="module")
def files():
    contents = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(FOLDER, name), "rb") as file:
            contents.append(file.read())
    return contents


@functools.cache
def libraries(byte_bpe, pieces):
    a = Tokenizer.from_str(byte_bpe.decode())
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_proto=pieces)


@functools.cache
def plain_groups(text, byte_bpe, pieces):
    """Groups of (A ids, B ids), found one token after the other."""
    if not text:
        return []
    a, b = libraries(byte_bpe, pieces)
    value = alignment.printable_bytes()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(value[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
               b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum(list(map(len, a_bytes))).tolist(), np.cumsum(list(map(len, b_bytes))).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a_ids[i:k], b_ids[j:m]))
        i, j = k, m
    return groups


def expected(texts, files):
    links = {n: Counter((x, y) for a, b in plain_groups(t, *files) for x in a for y in b) for n, t in texts.items()}
    documents = Counter(pair for found in links.values() for pair in found)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for doc_id, text in texts.items():
        groups = plain_groups(text, *files)
        line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        found = links[doc_id]
        yield (doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), found.total(),
               sum(n for p, n in found.items() if documents[p] == highest[p[0]]),
               sum(n * documents[p] for p, n in found.items()),
               hashlib.sha256(line.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("most", [alignment.BROADCAST_PAIRS, 0])
def test_links_of_documents(spark, files, tmp_path, monkeypatch, most):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", most)
    rng = random.Random(3)
    texts = {n: "".join(rng.choices(PIECES, k=rng.randint(1, 30))) for n in range(300)}
    texts |= {300: None, 301: "", 302: "a▁b", 303: "xy" * 500, 304: texts[7], 305: " ", 306: "ab " * 400}
    rows = [(n, text, "und") for n, text in texts.items()]  # a further column with a name of the result's
    spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, queries.token_links(spark, str(tmp_path)).collect()))
    assert found == list(expected(texts, files))


def test_pointer_jumping_finds_group_ends():
    a, b = alignment.last_of_group(np.array([2, 4, 6, 7, 9]), np.array([1, 3, 5, 6, 8, 9]))
    assert a.tolist() == [3, 3, 3, 5, 5]
    assert b.tolist() == [3, 3, 3, 3, 5, 5]


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align(docs, *files).drop("groups")
    assert alignment.with_link_counts(aligned, alignment.vocabulary_size(files[1])).collect() == []
