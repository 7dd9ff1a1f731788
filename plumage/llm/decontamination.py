"""Benchmark items that leaked into documents, also if their wording changed a little.

Benchmark items are weighed by TF-IDF and reduced to latent spaces by singular
value decomposition.  Only words of items have a place there, and frequencies are
counted over all passages of all documents, so neither long documents nor a large
vocabulary blur them.  Each space is made for a few items only, no more than it has
dimensions, so that every item keeps its full length in it, however large the
benchmark is.  Long items are cut into pieces first.  Overlapping passages of every
document are folded into each space.  Where a passage is close to a piece, the words
around it are compared with the whole item: most of the item must be there in order,
and so must its end, which holds the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.words import WordHasher, text_groups, texts_of

RANK = 192           # most pieces of items, and so dimensions, of one latent space
PIECE = 128          # words; longer items are cut, as a passage is close to no very long text
HALF = 16            # words; a passage has two halves and overlaps the next by one
MIN_COSINE = 0.3
MIN_SHARED = 0.5     # share of a short item's weight that makes a passage close to it, whatever else is there
MIN_COVERAGE = 0.8   # share of an item's words that must occur in order
MIN_ANSWER = 0.5     # the same for its last quarter
VERBATIM = 10        # items of fewer words must occur word for word
MIN_WORDS = 5        # shorter items can't be told from ordinary text
ITEM_BLOCK = 5000    # items that one pass over the documents looks for
GROUP_BYTES = 1 << 20


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """(ids, texts) in groups of bounded size, from batches of (id, text)."""
    for batch in batches:
        ids, done = batch.column(0).to_pylist(), 0
        for group in text_groups(batch.column(1), GROUP_BYTES):
            yield ids[done:done + len(group)], group
            done += len(group)


def half_passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The half passage of every word, and the first one of each text; an empty one ends each text."""
    counts = np.diff(first)
    half_first = np.concatenate([[0], np.cumsum(-(-counts // HALF) + 1)])
    text_no = np.repeat(np.arange(len(counts)), counts)
    return half_first[text_no] + (np.arange(first[-1]) - first[text_no]) // HALF, half_first


def places(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Position of each word in the sorted vocabulary, or its length for other words."""
    at = np.searchsorted(vocabulary, words)
    known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words
    return np.where(known, at, len(vocabulary))


def inverse_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """log(half passages / those with the word) for each word of the vocabulary, over all documents.

    The last entry is for all other words, which weigh as much as the vocabulary's do on average.
    """
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found = WordHasher(), np.zeros(size + 1, np.int64)
        for _, texts in grouped(batches):
            words, first = hasher(texts)
            half, half_first = half_passages(first)
            place = places(words[0], vocabulary)
            used = place < size
            found[:-1] += np.bincount(np.unique(half[used] * size + place[used]) % size, minlength=size)
            found[-1] += half_first[-1] - len(texts)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["word", "n"])

    counted = (docs.select(F.lit(0), F.col("text").cast("binary")).mapInArrow(count, "word bigint, n bigint")
               .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    n = np.zeros(size + 1)
    n[counted["word"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log((n[-1] + 1) / (n[:-1] + 0.5))
    return np.append(idf, idf.mean())


class LatentSpace(NamedTuple):
    """The main directions of a few pieces of items."""

    owners: np.ndarray   # the item of each piece
    place: np.ndarray    # row in ``folded`` of each word of the vocabulary, -1 for those of no piece
    folded: np.ndarray   # what a word adds to a passage
    items: np.ndarray    # the pieces, of length one, as columns
    enough: np.ndarray   # product with a piece that makes any passage close to it


def pieces_of(item_words: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """(item, words) of all items, the long ones cut into even pieces."""
    return [(i, piece) for i, words in enumerate(item_words) if len(words) >= MIN_WORDS
            for piece in np.array_split(words, -(-len(words) // PIECE))]


def latent_spaces(item_words: list[np.ndarray], vocabulary: np.ndarray, idf: np.ndarray) -> list[LatentSpace]:
    """Latent spaces of at most ``RANK`` pieces each."""
    spaces, pieces = [], pieces_of(item_words)
    edges = np.linspace(0, len(pieces), -(-len(pieces) // RANK) + 1).astype(int).tolist()
    for begin, end in zip(edges, edges[1:]):
        each = [places(words, vocabulary) for _, words in pieces[begin:end]]
        used = np.unique(np.concatenate(each))
        place = np.full(len(vocabulary) + 1, -1)
        place[used] = np.arange(len(used))
        vectors = np.zeros((end - begin, len(used)), np.float32)
        for row, words in zip(vectors, each):
            np.add.at(row, place[words], idf[words])
        lengths = np.linalg.norm(vectors, axis=1)
        vectors /= lengths[:, None]
        _, sizes, directions = np.linalg.svd(vectors, full_matrices=False)
        basis = directions[sizes > 1e-4 * sizes[0]].T
        # Some passage has at least HALF + 1 words of a piece, or all of a shorter one.
        whole = np.minimum(1, (HALF + 1) / np.array([len(words) for words in each]))
        spaces.append(LatentSpace(np.array([item for item, _ in pieces[begin:end]]), place,
                                  (basis * idf[used, None]).astype(np.float32), (vectors @ basis).T,
                                  (MIN_SHARED * whole * lengths).astype(np.float32)))
    return spaces


def places_in(item: np.ndarray) -> dict[int, int]:
    """For each word of an item, its places as bits."""
    bits: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        bits[word] = bits.get(word, 0) | 1 << i
    return bits


def common_words(bits: dict[int, int], length: int, region: np.ndarray) -> tuple[int, int]:
    """Length of the longest common subsequence, and how much of it lies in the item's last quarter.

    ``bits`` are the :func:`places_in` an item of ``length`` words.  Nothing is counted
    if the region lacks too many of them, in whatever order.  Bit i of ``row`` is 0
    where the common subsequence grows at word i of the item.
    """
    found = [bits[word] for word in region.tolist() if word in bits]
    if reduce(or_, set(found), 0).bit_count() < MIN_COVERAGE * length:
        return 0, 0
    full = (1 << length) - 1
    row = full
    for places in found:
        if hit := row & places:
            row = ((row + hit) | (row - hit)) & full
    grown = ~row & full
    return grown.bit_count(), (grown >> (length - answer_words(length))).bit_count()


def answer_words(length: int) -> int:
    return max(1, length // 4)


def holds(region: np.ndarray, item: np.ndarray) -> bool:
    """Whether the item's words stand in the region without a gap."""
    starts = np.flatnonzero(region[:max(0, len(region) - len(item) + 1)] == item[0])
    return any(np.array_equal(region[i:i + len(item)], item) for i in starts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, coverage) of documents and the benchmark items that they contain.

    ``coverage`` is the share of the item's words found in order.  Every document
    is searched as a whole for every item; the items are taken in blocks.  Items
    of five to nine words must occur word for word; shorter ones and null texts match
    nothing.  Repeated ids give a row for each document or item that has them.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    spark, kind = docs.sparkSession, (docs.schema["doc_id"].dataType, items.schema["item_id"].dataType)
    schema = f"doc_id {kind[0].simpleString()}, item_id {kind[1].simpleString()}, coverage double"
    n = items.count()
    if not n:
        return spark.createDataFrame([], schema)
    blocks = -(-n // ITEM_BLOCK)
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        words, first = WordHasher()(texts_of(own["text"].combine_chunks()))
        item_words = [words[0, a:b] for a, b in zip(first, first[1:])]
        known = [w for w in item_words if len(w) >= MIN_WORDS]
        if not known:
            continue
        vocabulary = np.unique(np.concatenate(known))
        idf = inverse_frequencies(docs, vocabulary)
        one = texts.mapInArrow(searcher(own["item_id"], item_words, vocabulary, idf), schema)
        found = one if found is None else found.union(one)
    return spark.createDataFrame([], schema) if found is None else found


def searcher(items: pa.ChunkedArray, item_words: list[np.ndarray], vocabulary: np.ndarray, idf: np.ndarray):
    """Function for mapInArrow that looks for a block of items in documents."""
    item_ids, item_type = items.to_pylist(), items.type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        spaces = latent_spaces(item_words, vocabulary, idf)
        bits = [places_in(words) for words in item_words]
        for batch in batches:
            rows = []
            for ids, texts in grouped(iter([batch])):
                words, first = hasher(texts)
                rows += [(ids[t], item_ids[i], share) for t, i, share in leaks_in(words[0], first, spaces, bits)]
            types = (batch.schema.types[0], item_type, pa.float64())
            columns = [pa.array([r[k] for r in rows], types[k]) for k in range(3)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage"])

    def leaks_in(words: np.ndarray, first: np.ndarray, spaces: list[LatentSpace],
                 bits: list[dict[int, int]]) -> list[tuple[int, int, float]]:
        each = places(words, vocabulary)
        half, half_first = half_passages(first)
        square = np.bincount(half, weights=idf[each] ** 2, minlength=half_first[-1])
        norms = np.sqrt(square[:-1] + square[1:]) + 1e-9
        best: dict[tuple[int, int], float] = {}
        for at, item in (pair for space in spaces for pair in close_pairs(space, each, half, norms)):
            wanted = item_words[item]
            text = int(np.searchsorted(half_first, at, "right")) - 1
            if best.get((text, item)) == 1.0:
                continue
            begin = first[text] + (at - half_first[text]) * HALF
            region = words[max(first[text], begin - len(wanted)):min(first[text + 1], begin + 2 * HALF + len(wanted))]
            if len(wanted) < VERBATIM:
                if holds(region, wanted):
                    best[text, item] = 1.0
                continue
            common, answer = common_words(bits[item], len(wanted), region)
            if common >= MIN_COVERAGE * len(wanted) and answer >= MIN_ANSWER * answer_words(len(wanted)):
                best[text, item] = max(best.get((text, item), 0.0), common / len(wanted))
        return [(text, item, share) for (text, item), share in best.items()]

    return run


def close_pairs(space: LatentSpace, each: np.ndarray, half: np.ndarray, norms: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (passage, item) that are close: by cosine, or as most of a short piece is there.

    ``each`` and ``half`` hold the place in the vocabulary and the half passage of
    every word, ``norms`` the lengths of the passages.
    """
    place = space.place[each]
    used = np.flatnonzero(place >= 0)
    if not len(used):
        return []
    sums = np.zeros((len(norms) + 1, space.folded.shape[1]), np.float32)
    starts = np.flatnonzero(np.diff(half[used], prepend=-1))
    sizes, target = np.diff(starts, append=len(used)), half[used[starts]]
    for nth in range(sizes.max()):  # one word of every half at a time
        more = sizes > nth
        sums[target[more]] += space.folded[place[used[starts[more] + nth]]]
    passages = sums[:-1] + sums[1:]
    # a passage that is too short in the latent space is close to no item
    least = np.minimum(MIN_COSINE * norms, space.enough.min())
    near = np.flatnonzero(np.einsum("ij,ij->i", passages, passages) >= (0.999 * least) ** 2)
    products = passages[near] @ space.items
    found = np.argwhere(products >= np.minimum(MIN_COSINE * norms[near, None], space.enough))
    return list(zip(near[found[:, 0]].tolist(), space.owners[found[:, 1]].tolist()))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
