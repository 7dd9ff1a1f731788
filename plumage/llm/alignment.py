"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end, the
text falls into groups: the smallest stretches that both cover with whole
tokens.  Tokens of one group are linked.  How many documents link two ids tells
which token of one vocabulary stands for which of the other, for example to carry
embeddings over to a new tokenizer.

Groups are found by pointer jumping.  Every token points to the token that overlaps
it and ends farthest right; doubling these steps brings each token to the last one
of its group after a few numpy passes, for all texts of a batch at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumage.llm.tables import written

#: White space with the text after it.  The separators \x1c to \x1f count as text, and a
#: carriage return right after text belongs to it, as some pieces end in one.
PARTS = re.compile(r"{ws}*{text}+(?:\r{ws}*{text}*)*|{ws}+".format(ws=r"[^\S\x1c-\x1f]", text=r"[\S\x1c-\x1f]"))
#: Pieces that would reach over the start of such a part.
CROSSING = re.compile(r"[^ ] |.[^\S \r\x1c-\x1f]", re.DOTALL)
BLOCK = 1 << 19  # characters of text aligned at a time
STEP = 4096  # parts that a library encodes at a time
MAX_KNOWN = 200_000  # parts of texts whose alignment a task remembers
BROADCAST_PAIRS = 8_000_000  # id pairs whose counts every executor can hold (under 400 MB)

SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
          "links array<struct<pair:bigint,n:bigint>>")


def printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes: printable
    Latin-1 characters stand for themselves, the other bytes for those from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = sorted(set(range(256)).difference(own))
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_size(piece_model: bytes) -> int:
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sequences, the number of the B token that ends its group.

    Both sequences are given by their tokens' increasing end positions and end together.
    """
    n = len(ends_b)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    # Tokens are numbered B first.  One that no token overreaches points to itself, or
    # from A to the B token with the same end.
    farthest = np.concatenate([np.where(ends_a[over_b] > ends_b, n + over_b, np.arange(n)), over_a])
    while True:
        further = farthest[farthest]
        if np.array_equal(further, farthest):
            return farthest[n:], farthest[:n]
        farthest = further


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


class Aligner:
    """Tokenises and aligns texts; remembers parts that it has met before.

    Both tokenizers must encode white space together with the text after it, so that
    the parts between can be encoded on their own.
    """

    def __init__(self, byte_bpe_json: bytes, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_bpe_json.decode())
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        value = printable_bytes()
        vocab = json.loads(byte_bpe_json)["model"]["vocab"]
        self.bytes_a = {i: bytes(map(value.__getitem__, t)) for t, i in vocab.items() if set(t) <= value.keys()}
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.n_b = b.get_piece_size()
        self.space = b.piece_to_id("▁")
        pieces = [b.id_to_piece(i).replace("▁", " ") for i in range(self.n_b)]
        if any(map(CROSSING.search, pieces)):
            raise ValueError("pieces hold white space after other text")
        self.bytes_b = {i: bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.encode() for i, p in enumerate(pieces)}
        self.n_a = max(self.bytes_a) + 1
        self.sizes_a, self.sizes_b = (np.array([len(of.get(i, b"")) for i in range(max(of) + 1)])
                                      for of in (self.bytes_a, self.bytes_b))
        # Ids as text, with what follows them inside a group and at the end of their side of it.
        self.written = np.array([f"{i}{after}" for n, ends in ((self.n_a, ",|"), (self.n_b, ",;"))
                                 for after in ends for i in range(n)], object)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.empty((0, 5), np.int64)  # tokens of A and B, groups, links, kinds of links
        self.pairs, self.times = np.empty(0, np.int64), np.empty(0, np.int64)

    def _pieces(self, parts: list[str]) -> list[list[int]]:
        """Ids of parts that begin a text or follow other text; the library puts a space
        before whatever it encodes."""
        ids = self.b.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)
        return [[self.space] if p == " " else i if p[0] == " " else i[1:] for p, i in zip(parts, ids)]

    def _learn(self, parts: list[str]) -> None:
        """Align new parts, all at once."""
        steps = [parts[i:i + STEP] for i in range(0, len(parts), STEP)]
        a = [e.ids for step in steps for e in self.a.encode_batch_fast(step, add_special_tokens=False)]
        b = [ids for step in steps for ids in self._pieces(step)]
        whole = "".join(parts).encode()
        if not all(whole == b"".join(map(of.__getitem__, chain.from_iterable(ids)))
                   for of, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            for k, part in enumerate(parts):
                if not all(part.encode() == b"".join(map(of.__getitem__, ids))
                           for of, ids in ((self.bytes_a, a[k]), (self.bytes_b, b[k]))):
                    a[k] = b[k] = []
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(parts)) for side in (a, b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        ends_a, ends_b = np.cumsum(self.sizes_a[flat_a]), np.cumsum(self.sizes_b[flat_b])
        last_a, last_b = last_of_group(ends_a, ends_b)
        ends, first_a = np.unique(last_a, return_index=True)  # one entry per group
        first_b = np.searchsorted(last_b, ends)
        part_of = np.repeat(np.arange(len(parts)), n_b)[ends]
        sizes_a, sizes_b = np.diff(first_a, append=len(flat_a)), np.diff(first_b, append=len(flat_b))

        # Links between the distinct ids of each group, so that repetitive text stays small.
        group_a, group_b = np.repeat(np.arange(len(ends)), sizes_a), np.repeat(np.arange(len(ends)), sizes_b)
        width = max(self.n_a, self.n_b)
        kinds_a, times_a = summed(group_a * width + flat_a, np.ones_like(flat_a))
        kinds_b, times_b = summed(group_b * width + flat_b, np.ones_like(flat_b))
        of_a = kinds_a // width
        start_b = np.searchsorted(kinds_b // width, np.arange(len(ends) + 1))
        many = np.diff(start_b)[of_a]
        other = ragged(start_b[of_a], many)
        ids = np.repeat(kinds_a % width, many) * self.n_b + kinds_b[other] % width
        key, times = summed_pairs(np.repeat(part_of[of_a], many), ids, np.repeat(times_a, many) * times_b[other])

        n = len(parts)
        sizes = np.stack([n_a, n_b, np.bincount(part_of, minlength=n), np.zeros(n, np.int64),
                          np.bincount(key[0], minlength=n)], axis=1)
        np.add.at(sizes[:, 3], part_of, sizes_a * sizes_b)

        # Groups as text: each group's A tokens, then its B tokens.
        words = np.empty(len(flat_a) + len(flat_b), np.int64)
        last = np.diff(group_a, append=-1) != 0
        words[np.arange(len(flat_a)) + first_b[group_a]] = flat_a + last * self.n_a
        last = np.diff(group_b, append=-1) != 0
        words[np.arange(len(flat_b)) + (first_a + sizes_a)[group_b]] = 2 * self.n_a + flat_b + last * self.n_b
        words = self.written[words].tolist()
        at = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        self.known.update(zip(parts, range(len(self.groups), len(self.groups) + n)))
        self.groups += ["".join(words[i:j]) for i, j in zip(at, at[1:])]
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pairs, self.times = np.concatenate([self.pairs, key[1]]), np.concatenate([self.times, times])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
        """Per text: the numbers of tokens of A and B, groups and links; its groups as text;
        and its linked id pairs (text, pair, times), all texts together and in order."""
        parts = [PARTS.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > MAX_KNOWN:
            self._forget()
        new = list(set().union(*parts).difference(self.known))
        if new:
            self._learn(new)
        rows = [np.fromiter(map(self.known.__getitem__, ps), np.int64, len(ps)) for ps in parts]
        rows = [r if len(r) and self.sizes[r, 0].all() else r[:0] for r in rows]  # an unlike part spoils its text
        flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
        text_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        totals = np.zeros((len(texts), 4), np.int64)
        np.add.at(totals, text_of, self.sizes[flat, :4])
        kinds = self.sizes[flat, 4]
        starts = np.cumsum(self.sizes[:, 4]) - self.sizes[:, 4]
        at = ragged(starts[flat], kinds)
        (text_no, pair), times = summed_pairs(np.repeat(text_of, kinds), self.pairs[at], self.times[at])
        return totals, ["".join(map(self.groups.__getitem__, r.tolist()))[:-1] for r in rows], (text_no, pair, times)


def summed_pairs(first: np.ndarray, second: np.ndarray, weights: np.ndarray) -> tuple[tuple, np.ndarray]:
    """As :func:`summed`, for keys of two numbers; the second is below 2 ** 40."""
    keys, sums = summed((first << 40) + second, weights)
    return (keys >> 40, keys & ((1 << 40) - 1)), sums


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``BLOCK`` characters of text."""
    start = total = 0
    for i, text in enumerate(batch.column("text")):
        total += len(text.as_py() or "")
        if total >= BLOCK:
            yield batch.slice(start, i + 1 - start)
            start, total = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def align(docs: DataFrame, byte_bpe_json: bytes, piece_model: bytes) -> DataFrame:
    """Token groups and links of every document (``doc_id``, ``text``; other columns are left out).

    Tokenizer A is a byte-level BPE and reads a space before the text; B is a sentence piece
    model, which adds that space itself.  ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.
    ``links`` has each distinct linked pair ``a * (size of B) + b`` and how often it occurs.
    Texts that are null or empty, or that one tokenizer does not keep byte for byte, have no
    tokens; their groups are an empty string.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads take memory
        aligner = Aligner(byte_bpe_json, piece_model)
        for batch in batches:
            for block in blocks(batch):
                totals, groups, (text_no, pair, times) = aligner(block.column("text").to_pylist())
                offsets = np.searchsorted(text_no, np.arange(len(groups) + 1)).astype(np.int32)
                links = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], ["pair", "n"]))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), *map(pa.array, totals.T), pa.array(groups, pa.string()), links],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(aligned, SCHEMA)


def with_link_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """How strong each document's links are in the whole corpus, in place of ``links``.

    A pair's count is the number of documents that link it; equal documents all count.
    ``n_best``: links whose pair has the highest count of all pairs with the same A id.
    ``count_sum``: the counts of all links, added up.  ``n_b`` is the size of vocabulary B.
    Counts are broadcast only up to ``BROADCAST_PAIRS`` pairs; beyond that, links are
    shuffled to them.
    """
    stored = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = stored.select("row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    same_a = Window.partitionBy(F.floor(F.col("pair") / n_b))
    counts = written(counts.withColumn("best", F.col("documents") == F.max("documents").over(same_a)), "pair-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    strength = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return (stored.drop("links").join(strength, "row", "left").drop("row")
            .withColumns({c: F.coalesce(c, zero) for c in ("n_best", "count_sum")}))
