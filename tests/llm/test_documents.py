"""Fingerprints, SimHash groups and token ids against plain Python on small rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F

from plumage.llm import fingerprints, simhash, tokenizer
from plumage.llm.groups import components
from plumage.llm.words import WordHasher, shingle_hashes


def near_copies(n: int) -> list[str]:
    """Made-up texts: some unrelated, some copies with a few words changed."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts: list[str] = []
    while len(texts) < n:
        words = rng.choices(vocabulary, k=rng.randint(1, 400))
        for _ in range(rng.choice([1, 1, 2, 12])):
            texts.append(" ".join(words))
            words = words[:]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return texts[:n]


ODD_TEXTS = [None, "", " \n\t ", "One", "one  two\tTHREE", "a b c d", "Ä ö ü É", "x " * 3000, "a b c d"]


def rows(spark, texts):
    """Documents with gaps between ids and a column whose name clashes with an output's."""
    data = [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id bigint, text string, fingerprint string").repartition(5)


def plain_simhash(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            best = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits)
            changed |= best < group[i]
            group[i] = min(best, group[i])
    return group


def test_simhash_groups_match_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)  # so that common keys are dealt over several cells
    texts = near_copies(150) + ODD_TEXTS
    want = {i * 3 + 1: plain_simhash(t) for i, t in enumerate(texts)}
    groups = plain_groups(want, 4)
    got = simhash.near_duplicate_groups(rows(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == want
    assert {r.doc_id: r.component_id for r in got} == groups
    assert len(set(groups.values())) < len(groups) - 20
    kept = simhash.keep_one_per_group(rows(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(groups.values())
    assert kept.columns == ["doc_id", "text", "fingerprint"]


def test_simhash_of_no_rows_and_rows_without_id(spark):
    empty = rows(spark, ["x"]).where("false")
    assert simhash.near_duplicate_groups(empty).collect() == []
    data = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id bigint, text string")
    got = simhash.near_duplicate_groups(data)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (4, 4), (4, 4)]


def test_every_pair_within_the_bit_distance_shares_a_block_key():
    masks = simhash.block_masks(4, 6)
    rng = np.random.default_rng(1)
    for _ in range(500):
        flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(m % 2**64 & flips == 0 for m in masks)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 2), (2, 2)], "a bigint, b bigint")
    got = dict(components(links).collect())
    assert got == {**{i: 10 for i in range(10, 61)}, 2: 2, 3: 2}


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_follow_an_edit_and_the_next_document(spark):
    texts = near_copies(80) + [t for t in ODD_TEXTS if t is None or " " not in t]
    got = {r.doc_id: r for r in fingerprints.edit_response(rows(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        row = got[i * 3 + 1]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, row.near_edited), (following, row.near_next)):
            a, b = shingles(text), shingles(other)
            true = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(near - true) < (0.12 if len(a | b) > fingerprints.K else 1e-9)
    assert got[1 + 3 * (len(texts) - 1)].fingerprint == got[1 + 3 * texts.index("a b c d")].fingerprint


def test_fingerprints_of_one_document_and_of_none(spark):
    one = fingerprints.edit_response(rows(spark, ["a b c d e f g h"]))
    assert [(r.doc_id, r.near_next) for r in one.collect()] == [(1, 1.0)]
    assert fingerprints.edit_response(rows(spark, ["x"]).where("false")).collect() == []


def test_merged_fingerprints_equal_the_sketch_of_all_parts(spark):
    texts = near_copies(40) + ["", None]
    data = rows(spark, texts).withColumn("site", F.col("doc_id") % 2)
    prints = data.select("site", fingerprints.fingerprint(F.col("text")).alias("p"))
    hasher = WordHasher()
    for row in fingerprints.merge(prints, "site", "p").collect():
        words = [hasher([(t or "").encode()])[0][0] for i, t in enumerate(texts) if (i * 3 + 1) % 2 == row.site]
        want = np.unique(np.concatenate([shingle_hashes(w, 5) for w in words]))[:fingerprints.K]
        assert bytes(row.p) == fingerprints.packed(want)


def test_compare_estimates_containment_and_counts(spark):
    words = [f"w{i}" for i in range(3000)]
    data = spark.createDataFrame([(" ".join(words[:1500]), " ".join(words))], "a string, b string")
    row = data.select(fingerprints.compare(fingerprints.fingerprint(F.col("a")),
                                           fingerprints.fingerprint(F.col("b"))).alias("c")).head().c
    assert abs(row.resemblance - 0.5) < 0.12 and row.containment > 0.8
    assert abs(row.shingles_a / 1496 - 1) < 0.25 and abs(row.shingles_b / 2996 - 1) < 0.25


def test_word_hashes_do_not_depend_on_neighbours_or_blocks(monkeypatch):
    texts = [b"One two", b"", b"two  ONE " + b"y" * 50, b"\n"]
    whole, first = WordHasher((3,))(texts)
    assert first.tolist() == [0, 2, 2, 5, 5]
    assert whole[0, 0] == whole[0, 3] and whole[0, 1] == whole[0, 2] and len(set(whole[0].tolist())) == 3
    assert whole[1, 0] == whole[0, 0]  # a word of three bytes is its own prefix
    monkeypatch.setattr("plumage.llm.words.BLOCK", 8)
    assert np.array_equal(WordHasher((3,))(texts)[0], whole)


@pytest.fixture(scope="module")
def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_the_library_and_decode_to_the_text(spark, rank_path):
    ranks = tokenizer.read_rank_file(spark, rank_path)
    plain = tokenizer.ByteBpe(ranks).encoding
    rng = random.Random(3)
    alphabet = ["a", "Zé", "7", "'s", "'", " ", "  ", "\n", "\t ", " ", " ", "\x1c", "!", "漢", "😀", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(600)] + near_copies(20)
    texts += [None, "x" + " " * 5000 + "y", " " * 3000, "\n" * 2500 + "z", "ab" * 40000]
    data = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    coded = data.select("i", tokenizer.encode(F.col("text"), ranks).alias("ids"))
    got = coded.select("i", "ids", tokenizer.decode(F.col("ids"), ranks).alias("back")).collect()
    assert len(got) == len(texts)
    at_once = data.select("i", tokenizer.round_trip(F.col("text"), ranks).alias("c")).select("i", "c.*").collect()
    assert sorted(at_once) == sorted(got)
    for row in got:
        text = texts[row.i] or ""
        assert row.ids == plain.encode_ordinary(text), repr(text[:80])
        assert bytes(row.back) == text.encode()


def test_white_space_runs_too_long_for_the_library(spark, rank_path):
    bpe = tokenizer.ByteBpe(tokenizer.read_rank_file(spark, rank_path))
    assert isinstance(bpe.encoding, tiktoken.Encoding)
    for text in (" " * 1_000_000 + "x", "\n" * 1_000_000, "a" + " " * 1_000_000):
        assert bpe.decode(bpe.encode(text).tolist()) == text.encode()
