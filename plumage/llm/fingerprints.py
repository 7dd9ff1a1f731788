"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``k`` smallest distinct 64-bit hashes of a text's
five-word shingles, in ascending order, eight bytes each.  Equal texts have
equal fingerprints.  The fingerprint of several parts together is the ``k``
smallest hashes of their fingerprints, so fingerprints can be merged.  Two of
them estimate resemblance and containment with a standard error of at most
``0.5 / sqrt(k)``; with fewer than ``k`` shingles every figure is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.words import WordHasher, shingle_hashes, texts_of

K = 256
SHINGLE_WORDS = 5
GROUP_BYTES = 4 << 20  # texts hashed together


def sketches(texts: list[bytes], hasher: WordHasher, k: int) -> list[np.ndarray]:
    """Bottom-k sketch of each text; empty for a text without words."""
    out, group, size = [], [], 0
    for i, text in enumerate(texts):
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES or i == len(texts) - 1:
            words, first = hasher(group)
            out += [np.unique(shingle_hashes(words[0, a:b], SHINGLE_WORDS))[:k]
                    for a, b in zip(first, first[1:])]
            group, size = [], 0
    return out


def packed(sketch: np.ndarray) -> bytes:
    return sketch.astype(">u8").tobytes()


def unpacked(sketch: bytes | None) -> np.ndarray:
    return np.frombuffer(sketch or b"", ">u8").astype(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray, k: int) -> float:
    """Estimated share of shingles that two texts have in common; 1 if neither has any."""
    both = np.union1d(a, b)[:k]
    if not len(both):
        return 1.0
    return float(np.isin(both, a).__and__(np.isin(both, b)).sum() / len(both))


def shingle_count(sketch: np.ndarray, k: int) -> float:
    """Estimated number of distinct shingles."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) * 2.0**64 / (float(sketch[-1]) + 1)


def fingerprint(text: Column, k: int = K) -> Column:
    """Fingerprint (binary) of each text; null counts as empty."""

    @F.arrow_udf("binary")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            yield pa.array(map(packed, sketches(texts_of(batch), hasher, k)), pa.binary())

    return prints(text.cast("binary"))


def compare(a: Column, b: Column, k: int = K) -> Column:
    """Resemblance, containment of ``a`` in ``b``, and both distinct shingle counts, all estimated.

    Containment is the share of ``a``'s shingles that ``b`` has; 1 if ``a`` has none.
    """

    @F.arrow_udf("resemblance double, containment double, shingles_a double, shingles_b double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = []
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            x, y = unpacked(x), unpacked(y)
            same, n, m = likeness(x, y, k), shingle_count(x, k), shingle_count(y, k)
            common = same * (n + m) / (1 + same)
            rows.append({"resemblance": same, "containment": min(1.0, common / n) if n else 1.0,
                         "shingles_a": n, "shingles_b": m})
        return pa.array(rows, pa.struct([(c, pa.float64()) for c in
                                         ("resemblance", "containment", "shingles_a", "shingles_b")]))

    return compared(a, b)


def merge(prints: DataFrame, key: str, column: str, k: int = K) -> DataFrame:
    """Fingerprint of all parts of each ``key`` together, as (key, column).

    Ranks within a key are cut to ``k`` before the shuffle, so one key may hold
    any share of the rows.  A key whose parts are all empty or null gets an
    empty fingerprint.
    """
    hashes = F.expr(f"transform(sequence(0, cast(length(`{column}`) / 8 as int)), "
                    f"i -> substring(`{column}`, i * 8 + 1, 8))")  # ends with an empty one
    rank = F.row_number().over(Window.partitionBy(key).orderBy("h"))
    cells = (prints.select(key, F.explode_outer(hashes).alias("h"))
             .select(key, F.coalesce("h", F.lit(b"")).alias("h")).distinct())
    return (cells.withColumn("rank", rank).where(F.col("rank") <= k + 1)
            .groupBy(key).agg(F.sort_array(F.collect_list("h")).alias("h"))
            .select(key, F.expr("aggregate(h, X'', (whole, x) -> concat(whole, x))").alias(column)))


def beside_successor(docs: DataFrame) -> DataFrame:
    """(bucket, borrowed, doc_id, text), so sorted that every document precedes the next by doc_id.

    Documents go to buckets of neighbouring ids.  The first document of each
    bucket is also lent to the bucket before it, and the very first one to the
    last bucket, so no document needs a row of another task.  Rows without a
    doc_id have no place in the order and are left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    spark = docs.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count)]
    cuts = docs.select(F.percentile_approx("doc_id", shares, 10 * count)).head()[0] or []
    splits = [-np.inf, *sorted({float(x) for x in cuts}), np.inf]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    place = Bucketizer(splits=splits, inputCol="at", outputCol="bucket")
    placed = place.transform(docs.withColumn("at", F.col("doc_id").cast("double")))
    firsts = sorted(placed.groupBy("bucket").agg(F.min("doc_id").alias("doc_id")).collect())
    lent = [(later.doc_id, earlier.bucket) for earlier, later in zip(firsts, firsts[1:] + firsts[:1])]
    # one row per bucket
    lent = F.broadcast(spark.createDataFrame(lent, "doc_id bigint, lent_to double"))
    copies = F.explode(F.array(F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("borrowed")),
                               F.struct(F.col("lent_to").alias("bucket"), F.lit(True).alias("borrowed"))))
    return (placed.join(lent, "doc_id", "left").select("doc_id", "text", copies.alias("copy"))
            .select("copy.bucket", "copy.borrowed", "doc_id", "text").where("bucket IS NOT NULL")
            .repartition("bucket").sortWithinPartitions("bucket", "borrowed", "doc_id"))


def edit_response(docs: DataFrame, k: int = K) -> DataFrame:
    """How each document's fingerprint answers to an edit, and how like the next document it is.

    The edited text has its last quarter (rounded down, in code points) replaced
    by the first as many code points of the next document by doc_id; the first
    document follows the last.  Returns one row (doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next) per document; null
    texts count as empty.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, "
              "edited_fingerprint binary, near_edited double, near_next double")
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = WordHasher(), []
        for batch in batches:
            raw = texts_of(batch.column("text"))
            rows = held + list(zip(batch.column("doc_id").to_pylist(), batch.column("borrowed").to_pylist(),
                                   [x.decode("utf-8", "replace") for x in raw], sketches(raw, hasher, k)))
            held = rows[-1:]
            pairs = [(x, y) for x, y in zip(rows, rows[1:]) if not x[1]]
            edited = []
            for (_, _, text, _), (_, _, following, _) in pairs:
                cut = len(text) // 4
                edited.append((text[:len(text) - cut] + following[:cut]).encode())
            after = sketches(edited, hasher, k)
            columns = [[x[0] for x, _ in pairs], [len(x[2]) for x, _ in pairs],
                       [hashlib.sha256(x).hexdigest() for x in edited],
                       [packed(x[3]) for x, _ in pairs], list(map(packed, after)),
                       [likeness(x[3], e, k) for (x, _), e in zip(pairs, after)],
                       [likeness(x[3], y[3], k) for x, y in pairs]]
            types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    ready = beside_successor(docs).select("borrowed", "doc_id", F.col("text").cast("binary").alias("text"))
    return ready.mapInArrow(run, schema)
