"""BPE encoding with a trie of distinct words, for vocabularies that encode word by word.

The BPE encoding of a word's prefix is known from its last token alone: the
token before it is the last token of a shorter prefix.  Of all tokens that end a
prefix, just one also follows the last token of what precedes it in the way that
the merges would leave them.  So a depth-first walk through the trie of all
distinct words finds one last token per node, and what words share at
their start is encoded once.

Texts are normalised and cut into words by the tokenizer file's own rules.  The
ids are packed as little-endian unsigned 32-bit integers, the form in which
training jobs load them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumage.llm.words import text_groups

GROUP = 4 << 20  # bytes of text whose new words form one trie
MAX_KNOWN = 600_000  # words, and pairs of tokens, that a task remembers


def shared_start(one: str, two: str) -> int:
    """Number of characters that both words start with."""
    if two.startswith(one):
        return len(one)
    return next(i for i, (a, b) in enumerate(zip(one, two + "\0")) if a != b)


def trie_paths(words: Iterable[str]) -> Iterator[tuple[str, int]]:
    """The trie of ``words`` in depth-first order: each word, and the depth at which
    its path leaves that of the word before it."""
    before = ""
    for word in sorted(words):
        yield word, shared_start(before, word) if before else 0
        before = word


def word_pattern(pre_tokenizer: dict) -> regex.Pattern | None:
    """The pattern whose matches are the words, if the tokenizer cuts texts by one such pattern."""
    match pre_tokenizer:
        case {"pretokenizers": [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]}:
            return regex.compile(pattern)
    return None


class WordBpe:
    """Encoder and decoder for one tokenizer file with a BPE model."""

    def __init__(self, tokenizer_json: bytes):
        self.library = Tokenizer.from_str(tokenizer_json.decode())
        self.normalize = self.library.normalizer.normalize_str if self.library.normalizer else str
        spec = json.loads(tokenizer_json)
        self.pattern = word_pattern(spec["pre_tokenizer"])
        model = spec["model"]
        self.end: str = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.built = {a + b: (rank, a, b) for rank, (a, b) in enumerate(merges)}
        self.ids: dict[str, int] = {t: i for t, i in model["vocab"].items() if t not in self.built}
        for token, (rank, a, b) in self.built.items():  # without tokens that the merges never reach
            if a in self.ids and b in self.ids and self._stay_apart(a, b, rank):
                self.ids[token] = model["vocab"][token]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = map(re.escape, sorted(self.special, key=len, reverse=True))
        self.specials = re.compile("(" + "|".join(longest_first) + ")") if self.special else None
        self.longest = max(map(len, self.ids))
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.known: dict[bytes, bytes] = {}

    def _stay_apart(self, left: str, right: str, limit: int) -> bool:
        """Whether no merge of a rank under ``limit`` joins characters of both tokens.

        The merges that built the two tokens are undone, latest first.  What then meets
        at the border must not merge sooner than the merge just undone did; equal
        merges take place from left to right.
        """
        while self.ranks.get((left, right), limit) >= limit:
            left_rank, _, left_end = self.built.get(left, (-1, "", ""))
            right_rank, right_start, _ = self.built.get(right, (-1, "", ""))
            if left_rank > right_rank:
                limit, left = left_rank, left_end
            elif right_rank >= 0:
                limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    def _last(self, tail: str, end: str, tokens: list[str]) -> tuple[str, int]:
        """The last token of a prefix and how many characters it covers.

        ``tail`` is the end of the prefix; ``tokens`` has the last token of all shorter ones.
        """
        for size in range(len(tail), 0, -1):
            token = tail[-size:] + end
            if token in self.ids:
                pair = tokens[-size], token
                fits = self.follows.get(pair)
                if fits is None:
                    fits = self.follows[pair] = not pair[0] or self._stay_apart(*pair, len(self.ranks))
                if fits:
                    return token, size
        raise ValueError(f"the vocabulary has no token for {tail[-1:]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Ids of every distinct word, found on one walk through their trie."""
        found = {}
        tokens, sizes = [""], [0]  # last token of each prefix on the current path, and its characters
        for word, shared in trie_paths(words):
            del tokens[min(shared + 1, len(word)):], sizes[min(shared + 1, len(word)):]
            for depth in range(len(tokens), len(word)):
                token, size = self._last(word[max(0, depth - self.longest):depth], "", tokens)
                tokens.append(token)
                sizes.append(size)
            token, size = self._last(word[-self.longest:], self.end, tokens)
            ids, at = [self.ids[token]], len(word) - size
            while at:
                ids.append(self.ids[tokens[at]])
                at -= sizes[at]
            found[word] = ids[::-1]
        return found

    def _cut(self, parts: list[str]) -> Iterator[list[str]]:
        """The words of each part in order, special tokens among them."""
        plain = [p for p in parts if p.isascii() and p.isprintable() and not (self.specials and self.specials.search(p))
                 ] if self.pattern else []
        at_once = dict(zip(plain, self.normalize("\n".join(plain)).split()))
        for part in parts:
            if part in at_once:
                yield self.pattern.findall(at_once[part])
                continue
            words = []
            for piece in self.specials.split(part) if self.specials else [part]:
                if piece in self.special:
                    words.append(piece)
                else:
                    words += [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.normalize(piece))]
            yield words

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each text.

        Texts are cut at ASCII white space, which no word contains.  Only parts not met
        before are cut into words, and only words not met before are encoded.
        """
        texts = [text.split() for text in texts]
        if max(map(len, (self.known, self.words, self.follows))) > MAX_KNOWN:
            self.known, self.words, self.follows = {}, {}, {}
        new = list(set().union(*texts).difference(self.known))
        cut = list(self._cut([part.decode() for part in new]))
        self.words.update((w, np.array([i], "<u4").tobytes()) for w, i in self.special.items())
        unknown = set().union(*cut).difference(self.words)
        self.words.update((w, np.array(ids, "<u4").tobytes()) for w, ids in self.encode_words(unknown).items())
        self.known.update((part, b"".join(map(self.words.__getitem__, words))) for part, words in zip(new, cut))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in texts]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each list of packed ids, special tokens included."""
        return [self.library.decode(np.frombuffer(x, "<u4").tolist(), skip_special_tokens=False) for x in ids]


def encode(text: Column, tokenizer_json: bytes) -> Column:
    """Packed token ids (binary) of each text; none for a null or empty one."""

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(tokenizer_json)
        for batch in batches:
            yield pa.array((x for group in text_groups(batch, GROUP) for x in bpe.encode(group)), pa.binary())

    return ids(text)


def round_trip(text: Column, tokenizer_json: bytes) -> Column:
    """Packed token ids of each text and the text that they decode to: struct (ids, decoded)."""

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(tokenizer_json)
        for batch in batches:
            ids, decoded = [], []
            for group in text_groups(batch, GROUP):
                found = bpe.encode(group)
                ids.append(pa.array(found, pa.binary()))
                decoded.append(pa.array(bpe.decode(found), pa.string()))
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return coded(text)


def decode(ids: Column, tokenizer_json: bytes) -> Column:
    """The text that packed ids stand for; null ids give an empty one."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(tokenizer_json)
        for batch in batches:
            yield pa.array((x for group in text_groups(batch, GROUP) for x in bpe.decode(group)), pa.string())

    return decoded(ids)
