"""Phrases, compared with plain counting.  All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from plumage.llm import phrases


def plain_collocations(rows, threshold, limit):
    out = []
    for lang in sorted({r[0] or "und" for r in rows}):
        counts, total = Counter(), 0
        for _, text in (r for r in rows if (r[0] or "und") == lang):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\n-\r]", text):
                words = re.findall(r"[^ \t]+", piece)
                total += len(words)
                counts.update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= threshold}
        rated = []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, _, left, right = min((1000 * a * total // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            rated.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rated)[:limit])]
    return out


@pytest.mark.parametrize("held", [phrases.HELD, 40])
def test_collocations_match_plain_counting(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "PART_TEXT", 2000)
    rng = random.Random(5)
    words = ["a", "The", "the", "Ä", "ä", "of", "new", "york", "city", "\x1c", "x-y", "日本", "it's", *map(str, range(60))]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!", "\r\n"]
    rows = [(rng.choice(["en", "en", "de", None]), "".join(
        rng.choice([*words, "new York city", "one two three four five six"]) + rng.choice(ends)
        for _ in range(rng.randint(0, 40)))) for _ in range(600)]
    rows += [("en", None), ("en", ""), (None, None), ("fr", "a b " * 3000), ("xx", "rare words")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, text string, phrase int")
    found = phrases.collocations(docs.repartition(5), threshold=8, limit=50)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 8, 50)


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(30, dtype=np.uint64), 50), rng.integers(100, 1 << 60, 20_000).astype(np.uint64)])
    rng.shuffle(keys)
    summary = phrases.MisraGries(len(keys), 50)
    for block in np.split(keys, 43):
        summary.add(*np.unique(block, return_counts=True))
        summary.shrink()
        assert len(summary.keys[0]) <= summary.capacity
    assert 0 < summary.lost < 50
    assert set(range(30)) <= set(summary.frequent().tolist())


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
