"""SimHash near-duplicates: fingerprints, links within a few bits, and groups.

Two fingerprints that differ in at most ``max_bits`` of 64 bits agree wholly on
at least ``blocks - max_bits`` of ``blocks`` groups of bits.  So they meet under
at least one key made of that many groups.  Within a key, a table of distances
to reference fingerprints (pivots) discards most pairs: if the distances to some
pivot differ by more than ``max_bits``, the fingerprints do too.  The survivors
are compared bit by bit.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.groups import components
from plumage.llm.words import mix, text_groups
from plumage.session import shared_root

PIVOTS = 16
GROUP_BYTES = 1 << 20
CELL = 2048  # fingerprints of one key that meet others in one go


def simhash_bits(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle_words].tolist()]
        stops = (ends[shingle_words - 1:] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], ">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint (bigint) of each text's word shingles, repeats counted.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of
    fewer words is one shingle; a text without words, or null, has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def bits(column: pa.Array) -> pa.Array:
        groups = text_groups(column, GROUP_BYTES)
        return pa.array([simhash_bits(x, shingle_words) for group in groups for x in group], pa.int64())

    return bits(text.cast("binary"))


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Signed masks, each of ``blocks - max_bits`` bit groups, one of which any linked pair shares."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    groups = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(x) for x in combinations(groups, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def local_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the index of the first one that it is linked with, through any chain.

    ``group`` is sorted; only members of one group are compared.
    """
    pivots = mix(np.arange(1, PIVOTS + 1, dtype=np.uint64))
    table = np.stack([np.bitwise_count(prints ^ p).astype(np.int8) for p in pivots])
    ends = np.searchsorted(group, group, "right")
    root = np.arange(len(group))
    left = root
    step = 1
    while True:
        left = left[left + step < ends[left]]
        if not len(left):
            return root
        a, b = left, left + step
        for row in table:  # discard by the largest coordinate difference
            near = np.abs(row[a] - row[b]) <= max_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        a, b = a[near], b[near]
        while len(a):
            x, y = root[a], root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            if len(a):
                np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
                while (root[root] != root).any():
                    root = root[root]
        step += 1


def link_cells(max_bits: int):
    """Links of sorted batches of (cell, fingerprint, node), as (a, b) from each group's first node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def links(cell, prints, node):
            root = local_links(cell, prints, max_bits)
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays(
                [pa.array(node[root[linked]]), pa.array(node[linked])], ["a", "b"])

        for batch in batches:
            cell, prints, node = (np.asarray(batch.column(i)) for i in range(3))
            part = (cell, prints.view(np.uint64), node)
            held = part if held is None else tuple(map(np.concatenate, zip(held, part)))
            whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            if whole:
                yield links(*(x[:whole] for x in held))
                held = tuple(x[whole:] for x in held)
        if held is not None and len(held[0]):
            yield links(*held)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints that differ in few bits.

    ``prints`` has one row (fingerprint, node) per distinct fingerprint.  The
    links join everything that direct comparison of all pairs would join, but
    are as few as the members, not as their pairs.  A key that many
    fingerprints share is dealt out over cells of bounded size, in which every
    two of its parts meet.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).cast("bigint").alias("m"))
                      for i, m in enumerate(block_masks(max_bits, blocks))])
    keyed = (prints.select("fingerprint", "node", F.explode(masks).alias("mask"))
             .select("fingerprint", "node",
                     F.xxhash64("mask.i", F.col("fingerprint").bitwiseAND(F.col("mask.m"))).alias("key")))
    shared = (keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
              .select("key", F.ceil(F.col("n") / CELL).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = (keyed.join(shared, "key").select("*", own.alias("own"), other.alias("other"))
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "fingerprint", "node"))
    return (cells.repartition("cell").sortWithinPartitions("cell", "node")
            .mapInArrow(link_cells(max_bits), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, max_bits: int = 4, shingle_words: int = 4) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that can be reached over links.
    Repeated rows stay repeated; rows without a doc_id get a fingerprint but take
    no part in groups, so their component is null.  Other columns are ignored.
    """
    shared_root(docs.sparkSession)  # a local session may have no checkpoint folder yet
    hashed = docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    prints = (hashed.groupBy("fingerprint").agg(F.min("doc_id").cast("bigint").alias("node"))
              .where("node IS NOT NULL").checkpoint())
    found = components(fingerprint_links(prints, max_bits))
    groups = (prints.join(found, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    joined = hashed.join(groups, "fingerprint", "left")
    return joined.select("doc_id", "fingerprint",
                         F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, max_bits: int = 4, shingle_words: int = 4) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest doc_id of each group stays."""
    groups = near_duplicate_groups(docs, max_bits, shingle_words)
    surplus = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti")
