"""Frequent phrases whose words occur together far more often than apart.

Counting every phrase of a corpus would shuffle mostly phrases that occur once.
So a first pass keeps Misra-Gries summaries: phrases are dealt over hash
partitions, and each partition keeps more counters than its number of
occurrences divided by the wanted frequency.  Whenever counters run out, all
counts shrink alike; no phrase of that frequency can vanish.  Summaries of parts of the corpus merge
in the same way.  A second pass counts the surviving phrases exactly.

Single words go first, then pairs: phrases that hold a rare word or pair are rare
themselves and need no counter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.tables import written
from plumage.llm.words import MULTIPLIER, WordHasher, mix, text_groups

MAX_WORDS = 5
GROUP = 2 << 20  # bytes of text hashed at a time
HELD = 2_000_000  # counters that a task gathers before it hands them on
PART_TEXT = 4 << 20  # characters of text per hash partition
MAX_PARTS = 1 << 16
MAX_FILTER_BITS = 1 << 27  # 16 MB; a fuller filter lets more rare phrases through, never fewer frequent ones

#: A to Z become lower case; the characters that end a piece become line breaks.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
IS_WORD = np.ones(256, np.int8)
IS_WORD[list(b" \t\n")] = 0


def language_seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def passes(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    at = keys & np.uint64(len(bits) * 8 - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Phrases:
    """The words of some texts, with a hash for every phrase of them."""

    def __init__(self, hasher: WordHasher, texts: list[bytes], langs: list[str]):
        texts = [t.translate(FOLD) for t in texts]
        self.langs = langs
        self.words, first = hasher(texts)
        self.words = self.words[0]
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(first))
        seeds = np.array([language_seed(x) for x in langs], np.uint64)
        self.seeds = seeds[self.text_of]
        self.data = b"\n".join(texts) + b"\n"
        data = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(IS_WORD[data], prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(data == 10, dtype=np.int32)[self.starts]

    def keys(self, size: int, known: np.ndarray | None = None, span: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all phrases of ``size`` words inside one piece, and each one's first word.

        ``known``: for every word, whether the ``span`` words from there on are a phrase that
        longer ones may hold.
        """
        n = max(len(self.words) - size + 1, 0)
        fits = self.piece[:n] == self.piece[len(self.words) - n:]
        for i in range(size - span + 1 if known is not None else 0):
            fits &= known[i:i + n]
        at = np.flatnonzero(fits)
        total = self.seeds[at] + np.uint64(size)
        for i in range(size):
            total = total * MULTIPLIER + self.words[at + i]
        return mix(total), at

    def passed(self, size: int, bits: np.ndarray) -> np.ndarray:
        """For every word, whether a phrase of ``size`` words starts there and passes the filter."""
        found = np.zeros(len(self.words), bool)
        keys, at = self.keys(size)
        found[at] = passes(keys, bits)
        return found

    def text(self, first: int, size: int) -> bytes:
        return b" ".join(self.data[s:e] for s, e in zip(self.starts[first:first + size], self.ends[first:first + size]))


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One counter per distinct key, in order."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class MisraGries:
    """Counters for the frequent keys of one hash partition, whose total count is known."""

    def __init__(self, total: int, threshold: int):
        self.threshold, self.capacity = threshold, total // threshold + 1
        self.lost = 0  # the most that any key's count can be too low
        self.keys, self.counts, self.waiting = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.waiting += len(keys)
        if self.waiting > max(self.capacity, HELD):
            self.shrink()

    def shrink(self) -> None:
        """Merge what was added; take the first count beyond the capacity off all counts."""
        keys, counts = merged(self.keys, self.counts)
        if len(keys) > self.capacity:
            cut = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.lost += int(cut)
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts, self.waiting = [keys], [counts], 0

    def frequent(self) -> np.ndarray:
        """All keys with a count of the threshold or more, and few others."""
        self.shrink()
        return self.keys[0][self.counts[0] + self.lost >= self.threshold]


def batches_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
    return groupby(rows, lambda row: row["part"])


def frequent_keys(docs: DataFrame, sizes: range, threshold: int, n_parts: int,
                  shorter: np.ndarray | None = None, span: int = 1) -> DataFrame:
    """Hashes (``key``) of all phrases that occur ``threshold`` times or more, and of a few others.

    ``shorter`` is the filter of all frequent phrases of ``span`` words, if they are known.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact counters of some texts, cut by hash partition; before them a row with their total."""
        hasher, keys, counts, held = WordHasher(), [], [], 0

        def handed_on() -> pa.RecordBatch:
            ks, cs = merged(keys, counts)
            part = ((ks >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
            at = np.searchsorted(part, np.arange(n_parts + 1, dtype=np.uint64))
            rows = [(p, i, j) for p, (i, j) in enumerate(zip(at, at[1:])) if i < j]
            columns = ([p for p, _, _ in rows] * 2, [int(cs[i:j].sum()) for _, i, j in rows] + [None] * len(rows),
                       [None] * len(rows) + [ks[i:j].tobytes() for _, i, j in rows],
                       [None] * len(rows) + [cs[i:j].astype(np.uint32).tobytes() for _, i, j in rows])
            types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["part", "total", "keys", "counts"])

        for texts, langs in grouped(batches):
            phrases = Phrases(hasher, texts, langs)
            known = None if shorter is None else phrases.passed(span, shorter)
            found, times = np.unique(np.concatenate([phrases.keys(n, known, span)[0] for n in sizes]), return_counts=True)
            keys, counts, held = [*keys, found], [*counts, times.astype(np.uint32)], held + len(found)
            if held > HELD:
                yield handed_on()
                keys, counts, held = [], [], 0
        if held:
            yield handed_on()

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in batches_by_part(batches):
            total, summary = 0, None
            for row in rows:  # the totals come first
                if row["keys"] is None:
                    total += row["total"]
                    continue
                summary = summary or MisraGries(total, threshold)
                summary.add(np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array(summary.frequent().view(np.int64))], ["key"])

    found = docs.mapInArrow(summaries, "part int, total bigint, keys binary, counts binary")
    dealt = found.repartition("part").sortWithinPartitions("part", F.col("total").isNull())
    return written(dealt.mapInArrow(survivors, "key bigint"), "frequent-keys")


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str]]]:
    """Texts and languages, a few megabytes at a time."""
    for batch in batches:
        langs, at = batch.column("lang").to_pylist(), 0
        for texts in text_groups(batch.column("text"), GROUP):
            yield texts, langs[at:at + len(texts)]
            at += len(texts)


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A bit array in which the bit of every key is set: 16 bits a key, up to ``MAX_FILTER_BITS``."""
    size = min(MAX_FILTER_BITS, 1 << max(15, (16 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(size - 1) + 1  # bitmaps count from 1
    maps = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for bucket, found in maps.collect():
        bits[(bucket - 1) << 12:bucket << 12] = np.frombuffer(found, np.uint8)
    return bits


def phrase_counts(docs: DataFrame, threshold: int, max_words: int = MAX_WORDS) -> DataFrame:
    """How often each word and phrase occurs in its language, for those that do so
    ``threshold`` times or more: (lang, phrase, n).  Phrase null: all words together."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    size = docs.agg(F.sum(F.length("text"))).head()[0] or 0
    n_parts = min(MAX_PARTS, size // PART_TEXT + 1)
    words = frequent_keys(docs, range(1, 2), threshold, n_parts)
    pairs = frequent_keys(docs, range(2, 3), threshold, n_parts, bit_filter(words))
    longer = frequent_keys(docs, range(3, max_words + 1), threshold, n_parts, bit_filter(pairs), span=2)
    wanted = bit_filter(words.union(pairs).union(longer))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for texts, langs in grouped(batches):
            phrases = Phrases(hasher, texts, langs)
            rows = [(lang, None, n) for lang, n in zip(langs, np.bincount(phrases.text_of, minlength=len(langs)).tolist())]
            known = None
            for n in range(1, max_words + 1):
                keys, at = phrases.keys(n, known, n - 1)
                passed = passes(keys, wanted)
                known = np.zeros(len(phrases.words), bool)
                known[at] = passed
                _, first, times = np.unique(keys[passed], return_index=True, return_counts=True)
                first = at[passed][first]
                rows += [(langs[t], phrases.text(i, n), c) for t, i, c in
                         zip(phrases.text_of[first].tolist(), first.tolist(), times.tolist())]
            lang, phrase, n = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
                ["lang", "phrase", "n"])

    counts = docs.mapInArrow(counted, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"))
    return written(counts.where((F.col("n") >= threshold) | F.col("phrase").isNull()), "phrase-counts")


def part(words: Column | str, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, threshold: int = 100, limit: int = 2000) -> DataFrame:
    """The ``limit`` best phrases of two to five words of each language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has ``text`` and ``lang``; other columns are ignored, null texts have no words, and
    a null language is ``und``.  Texts are cut into pieces at punctuation and line breaks, and
    pieces into words at spaces and tabs; A to Z count as lower case.

    ``a``: how often the phrase occurs, at least ``threshold`` times.  Cut in two, its parts
    occur ``l`` and ``r`` times; ``n`` words are in all texts.  The score is
    1000 * a * n / (l * r), rounded down, for the cut where it is lowest.  A phrase that only
    ever occurs inside one longer phrase is left out.
    """
    counts = phrase_counts(docs, threshold)
    totals = counts.where("phrase IS NULL").select("lang", F.col("n").alias("all_words"))
    counts = counts.where("phrase IS NOT NULL")
    found = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1).withColumnRenamed("n", "a")

    inner = found.where(F.size("words") > 2).select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda i: part("words", i, F.col("size")))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")

    k, size = F.col("k"), F.size("words")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).withColumns(
        {"left": part("words", F.lit(1), k), "right": part("words", k + 1, size - k)})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(CAST(a AS DECIMAL(18, 0)) * all_words * 1000) DIV (CAST(l AS DECIMAL(18, 0)) * r)")
    scored = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= limit).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
