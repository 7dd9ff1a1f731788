"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Texts are cut at white space that follows other text.  Every match of the split
pattern ends there, so the parts can be encoded on their own, which keeps very
long texts within the library's limits and lets a task reuse the ids of parts
that it has met before.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space and the text after it; white space at the end.
PARTS = re.compile(r"[ \t\n\r\x0b\x0c]*[^ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+")
#: The same cuts for texts that hold white space outside ASCII, which may continue a run.
CAREFUL_CUTS = re.compile(r"(?<=\S)(?=[ \t\n\r\x0b\x0c])")
OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")
MAX_KNOWN = 100_000  # parts whose ids a task remembers
ROWS = 200  # held as Python objects at a time


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                          special_tokens={})
        self.ranks = ranks
        self.known: dict[str, list[int]] = {}

    @cached_property
    def one_piece(self) -> tiktoken.Encoding:
        """Takes a text as a single piece; few texts need it."""
        return tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def _encode_part(self, part: str) -> list[int]:
        """Ids of one part.

        A long run of white space is encoded as the one piece that the pattern
        makes of it: all of it at the end of a text, else all but its last
        character.  The library's own matcher fails on such runs.
        """
        ids, at = [], 0
        for run in LONG_SPACE.finditer(part):
            end = run.end() if run.end() == len(part) else run.end() - 1
            ids += self.encoding.encode_ordinary(part[at:run.start()])
            ids += self.one_piece.encode_ordinary(part[run.start():end])
            at = end
        return ids + self.encoding.encode_ordinary(part[at:])

    def _ids(self, part: str) -> list[int]:
        ids = self.known.get(part)
        if ids is None:
            ids = self._encode_part(part)
            if len(part) <= 40:
                if len(self.known) >= MAX_KNOWN:
                    self.known.clear()
                self.known[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        parts = CAREFUL_CUTS.split(text) if OTHER_SPACE.search(text) else PARTS.findall(text)
        return np.fromiter(chain.from_iterable(map(self._ids, parts)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


def slices(batch: pa.Array) -> Iterator[pa.Array]:
    return (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS))


def id_lists(each: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(each) + 1, np.int32)
    np.cumsum([len(x) for x in each], out=offsets[1:])
    flat = np.concatenate(each) if each else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids (array of int) of each text; a null text counts as empty and gets no ids."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(rank_file)
        for batch in batches:
            yield id_lists([bpe.encode(x or "") for part in slices(batch) for x in part.to_pylist()])

    return ids(text)


def round_trip(text: Column, rank_file: bytes) -> Column:
    """Token ids of each text and the bytes that they decode to, as a struct (ids, decoded).

    The same as ``decode(encode(text))``, but a task needs one Python worker with
    one vocabulary for it, not two.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(rank_file)
        for batch in batches:
            ids = [bpe.encode(x or "") for part in slices(batch) for x in part.to_pylist()]
            decoded = pa.array((bpe.decode(x.tolist()) for x in ids), pa.binary())
            yield pa.StructArray.from_arrays([id_lists(ids), decoded], ["ids", "decoded"])

    return coded(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that the ids stand for; they need not be valid UTF-8.  Null ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(rank_file)
        for batch in batches:
            yield pa.array((bpe.decode(x or []) for part in slices(batch) for x in part.to_pylist()), pa.binary())

    return decoded(ids)


def read_rank_file(spark: SparkSession, path: str) -> bytes:
    """The rank file's content, read by Spark so that it may lie in any store."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])
