"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word is known by the hashes of itself and of its first four and five bytes, so
inflected forms share what is learned.  Filters over one, two and three words are
pooled by their maximum over the whole text, however long it is.  The network is
trained in numpy on a bounded sample of labelled texts; scoring runs on all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.words import WordHasher, text_groups, texts_of

SAMPLE = 6000  # labelled texts that are learned from, at most about so many
PREFIXES = (4, 5)
WIDTHS = (1, 2, 3)
SIZE = 8       # of an embedding
FILTERS = 6    # for each width
EPOCHS = 5
MIN_TEXTS = 3  # texts that a word or prefix must occur in to get an embedding
MIN_EVIDENCE = 10.0  # log-likelihood ratio of its link with the label
DEFAULT_THRESHOLD = 0.3
SLOT_BITS = 20
GROUP_BYTES = 1 << 19


class Model(NamedTuple):
    known: np.ndarray       # hashes that have an embedding; the first stands for all others
    embedding: np.ndarray   # a row for each; zero for the first
    filters: list[np.ndarray]  # per width: (width * SIZE, FILTERS)
    bias: np.ndarray        # (len(WIDTHS), FILTERS)
    weights: np.ndarray     # of the pooled filters
    offset: float
    thresholds: dict[str, float]  # by language


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Features:
    """Embedding rows of the words of some texts.

    Words without an embedding are left out, so that the known ones before and
    after them become neighbours, both when the filters learn and when they score.
    """

    def __init__(self, known: np.ndarray):
        self.hasher, self.known = WordHasher(PREFIXES), known
        self.slot = np.zeros(1 << SLOT_BITS, np.int32)
        order = np.arange(len(known) - 1, 0, -1)  # the strongest come first and win a shared slot
        self.slot[known[order] >> np.uint64(64 - SLOT_BITS)] = order

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Rows (one line for the words, one per prefix) and each text's first word."""
        hashes, first = self.hasher(texts)
        hashes += np.arange(len(hashes), dtype=np.uint64)[:, None]
        rows = self.slot[hashes >> np.uint64(64 - SLOT_BITS)]
        rows = np.where(self.known[rows] == hashes, rows, 0)
        known = np.flatnonzero(rows.any(axis=0))
        return rows[:, known], np.searchsorted(known, first)


def select_features(texts: list[bytes], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that tell toxic texts from others, strongest first, and their log odds."""
    hasher, n = WordHasher(PREFIXES), len(texts)
    seen = []
    for text in texts:
        hashes = hasher([text])[0]
        seen.append(np.unique(hashes + np.arange(len(hashes), dtype=np.uint64)[:, None]))
    flat = np.concatenate(seen) if seen else np.empty(0, np.uint64)
    labels = np.repeat(toxic, [len(x) for x in seen])
    hashes, where = np.unique(flat, return_inverse=True)
    both = np.bincount(where, minlength=len(hashes)).astype(float)
    bad = np.bincount(where, weights=labels, minlength=len(hashes))
    rate = toxic.mean() if n else 0.5
    good = both - bad
    ratio = 2 * (bad * np.log(np.maximum(bad, 1e-9) / (both * rate + 1e-9))
                 + good * np.log(np.maximum(good, 1e-9) / (both * (1 - rate) + 1e-9)))
    odds = np.log((bad + 0.3) / (toxic.sum() + 1)) - np.log((good + 0.3) / ((1 - toxic).sum() + 1))
    chosen = np.flatnonzero((both >= MIN_TEXTS) & (ratio >= MIN_EVIDENCE))
    chosen = chosen[np.argsort(-ratio[chosen], kind="stable")]
    return (np.concatenate([np.zeros(1, np.uint64), hashes[chosen]]),
            np.concatenate([[0.0], np.clip(odds[chosen], -3, 3)]))


def learn(texts: list[bytes], toxic: np.ndarray, seed: int = 1) -> Model:
    """Train the network on texts and their labels (0 or 1) by stochastic gradient descent.

    Embeddings start from each word's log odds, so few labelled texts suffice.
    """
    rng = np.random.default_rng(seed)
    known, odds = select_features(texts, toxic)
    embedding = rng.normal(0, 0.05, (len(known), SIZE)).astype(np.float32)
    embedding[:, 0] = odds / len(PREFIXES + (0,))
    embedding[0] = 0
    filters = [rng.normal(0, 0.1, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[::SIZE, :FILTERS // 2] += 1.0 / len(WIDTHS)
    bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
    weights = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
    offset = -3.0
    features = Features(known)
    rows = [features([text])[0] for text in texts]
    for epoch in range(EPOCHS):
        rate = 0.05 / (1 + epoch)
        for i in rng.permutation(len(rows)):
            padded = np.pad(rows[i], ((0, 0), (2, 2)))
            x = embedding[padded].sum(axis=0)
            pooled, picks = [], []
            for k, width in enumerate(WIDTHS):
                windows = np.hstack([x[j:len(x) - width + 1 + j] for j in range(width)])
                z = windows @ filters[k] + bias[k]
                best = z.argmax(axis=0)
                pooled.append(z[best, np.arange(FILTERS)])
                picks.append((windows[best], best))
            h = np.maximum(np.concatenate(pooled), 0)
            error = float(sigmoid(h @ weights + offset) - toxic[i])
            back = np.where(h > 0, error * weights, 0).reshape(len(WIDTHS), FILTERS)
            weights -= rate * (error * h + 1e-4 * weights)
            offset -= rate * error
            for k, width in enumerate(WIDTHS):
                windows, best = picks[k]
                into = (filters[k] * back[k]).T.reshape(FILTERS, width, SIZE)
                filters[k] -= rate * (windows * back[k][:, None]).T
                bias[k] -= rate * back[k]
                for j in range(width):
                    for row in padded[:, best + j]:
                        np.subtract.at(embedding, row, rate * into[:, j])
            embedding[0] = 0
    return Model(known, embedding, filters, bias, weights, offset, {})


def score_texts(texts: list[bytes], model: Model, features: Features) -> np.ndarray:
    """Probability that each text is toxic."""
    rows, first = features(texts)
    n, around = len(texts), 2
    # every text gets two empty words before and behind it
    total = rows.shape[1] + 2 * around * n
    text_no = np.repeat(np.arange(n), np.diff(first))
    place = np.arange(rows.shape[1]) + around * (2 * text_no + 1)
    x = np.zeros((total + around, SIZE), np.float32)
    x[place] = model.embedding[rows].sum(axis=0)
    starts = first[:-1] + 2 * around * np.arange(n)
    stops = first[1:] + around * (2 * np.arange(n) + 1)
    cuts = np.column_stack([starts, stops]).reshape(-1)
    pooled = []
    for k, width in enumerate(WIDTHS):
        z = sum(x[j:total + j] @ model.filters[k][j * SIZE:(j + 1) * SIZE] for j in range(width))
        pooled.append(np.maximum.reduceat(z, cuts, axis=0)[::2] + model.bias[k])
    return sigmoid(np.maximum(np.hstack(pooled), 0) @ model.weights + model.offset)


def calibrated(scores: np.ndarray, toxic: np.ndarray, langs: list[str | None]) -> dict[str, float]:
    """For each language the threshold with the best F1 score, nearest to the default among equals."""
    out = {}
    for lang in {x for x in langs if x is not None}:
        own = np.array([x == lang for x in langs])
        s, y = scores[own], toxic[own]
        if y.sum() < 5:
            continue
        options = np.linspace(0.1, 0.9, 17)
        f1 = [2 * (y * (s >= t)).sum() / max(1, y.sum() + (s >= t).sum()) for t in options]
        best = [t for t, f in zip(options, f1) if f == max(f1)]
        out[lang] = float(min(best, key=lambda t: abs(t - DEFAULT_THRESHOLD)))
    return out


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on rows (doc_id, text, lang, toxic); about ``sample`` of them, chosen by a hash of doc_id.

    A quarter of the sample only sets the thresholds by language.  The language
    is no input of the score.  Rows without a label are left out; without any
    toxic or any clean row, every text scores the same.
    """
    labelled = labelled.where("toxic IS NOT NULL")
    share = min(1.0, sample / max(1, labelled.count()))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000))
    rows = (labelled.where(place < int(share * 1_000_000))
            .select(F.col("text").cast("binary").alias("text"), "lang", F.col("toxic").cast("double").alias("toxic"),
                    (place % 4 == 0).alias("held")).toArrow())
    texts, held = texts_of(rows["text"].combine_chunks()), np.array(rows["held"].to_pylist(), bool)
    toxic, langs = np.array(rows["toxic"].to_pylist(), float), rows["lang"].to_pylist()
    fit, check = np.flatnonzero(~held), np.flatnonzero(held)
    model = learn([texts[i] for i in fit], toxic[fit])
    if not len(check):
        return model
    features = Features(model.known)
    scores = np.concatenate([score_texts([texts[i]], model, features) for i in check])
    return model._replace(thresholds=calibrated(scores, toxic[check], [langs[i] for i in check]))


def toxicity(text: Column, model: Model) -> Column:
    """Score of each text from 0 to 1; higher means likelier toxic.  Null counts as empty."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features(model.known)
        for batch in batches:
            scored = [score_texts(group, model, features) for group in text_groups(batch, GROUP_BYTES)]
            yield pa.array(np.concatenate([np.empty(0), *scored]), pa.float64())

    return scores(text.cast("binary"))


def threshold(lang: Column, model: Model) -> Column:
    """The calibrated threshold of each row's language, else the default."""
    found = F.lit(DEFAULT_THRESHOLD)
    for name, value in sorted(model.thresholds.items()):
        found = F.when(lang == name, value).otherwise(found)
    return found


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents whose score is below the threshold of their language."""
    return docs.where(toxicity(F.col("text"), model) < threshold(F.col("lang"), model))
