"""Secrets in texts, found by one automaton for all rules.

The rules' triggers are compiled into a single deterministic automaton, by
subset construction and minimisation, held as an array of transitions.  Texts
are cut into parts, which are scanned side by side, one byte of each per step.  Only a text in which a trigger ends is
then matched with that rule's full pattern, which gives the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as ops
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plumage.llm.words import text_groups


class Rule(NamedTuple):
    kind: str
    trigger: str  # must end somewhere in every text that the pattern matches
    pattern: str  # its last group, if any, is the secret itself
    least: int    # fewest characters of the secret


NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", NAMED + "[A-Za-z0-9+/_.=-]{8}", NAMED + "([A-Za-z0-9+/_.=-]+)", 8),
    Rule("access", "AKIA[A-Z0-9]{12}", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]{32}", "(?<![0-9a-f])[0-9a-f]{32,}", 32),
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]", "gh[opsu]_[A-Za-z0-9]{36,}", 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9]", "xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    Rule("private_key", "PRIVATE KEY-----", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0),
)
BASE_KINDS = ("assign", "access", "hex")
PART = 2048  # bytes that are scanned one after the other
GROUP_BYTES = 16 << 20


class Nfa:
    """Nondeterministic automaton of several patterns over bytes."""

    def __init__(self, patterns: list[str]):
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []
        self.start = self._state()
        self.accepts: dict[int, int] = {}
        for i, pattern in enumerate(patterns):
            end = self._add(_parser.parse(pattern), self.start, False)
            self.accepts[end] = 1 << i

    def _state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def _step(self, at: int, codes: set[int]) -> int:
        new = self._state()
        self.moves[at].append((frozenset(codes), new))
        return new

    def _add(self, tree, at: int, fold: bool) -> int:
        for op, value in tree:
            if op is ops.LITERAL:
                at = self._step(at, cases({value}, fold))
            elif op is ops.IN:
                codes = set()
                for kind, x in value:
                    codes |= {x} if kind is ops.LITERAL else set(range(x[0], x[1] + 1))
                at = self._step(at, cases(codes, fold))
            elif op is ops.SUBPATTERN:
                at = self._add(value[3], at, fold or bool(value[1] & re.IGNORECASE))
            elif op is ops.BRANCH:
                ends = [self._add(branch, at, fold) for branch in value[1]]
                at = self._state()
                for end in ends:
                    self.free[end].append(at)
            elif op is ops.MAX_REPEAT:
                at = self._repeat(*value, at, fold)
            else:
                raise ValueError(f"a trigger cannot use {op}")
        return at

    def _repeat(self, least: int, most: int, tree, at: int, fold: bool) -> int:
        for _ in range(least):
            at = self._add(tree, at, fold)
        if most is ops.MAXREPEAT:
            loop = self._state()
            self.free[at].append(loop)
            self.free[self._add(tree, loop, fold)].append(loop)
            return loop
        skips = [at]
        for _ in range(most - least):
            at = self._add(tree, at, fold)
            skips.append(at)
        end = self._state()
        for skip in skips:
            self.free[skip].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset:
        todo, seen = list(states), set(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


def cases(codes: set[int], fold: bool) -> set[int]:
    """The codes, with both cases of ASCII letters if ``fold``."""
    return {ord(y) for x in codes for y in (chr(x).lower(), chr(x).upper())} if fold else codes


class Automaton(NamedTuple):
    byte_class: np.ndarray   # of each byte
    table: np.ndarray        # next state by state and byte class; state 0 is the start
    accepts: np.ndarray      # bit mask of the rules whose trigger ends in a state


def compile_rules(triggers: list[str]) -> Automaton:
    """Minimal deterministic automaton that finds the triggers (64 at most) anywhere in a text."""
    if len(triggers) > 64:
        raise ValueError(f"{len(triggers)} rules; one automaton takes 64")
    nfa = Nfa(triggers)
    sets = sorted({codes for moves in nfa.moves for codes, _ in moves}, key=sorted)
    member = np.array([[b in codes for codes in sets] for b in range(256)])
    examples, byte_class = np.unique(member, axis=0, return_index=True, return_inverse=True)[1:]
    start = nfa.closure({nfa.start})
    number, rows, todo = {start: 0}, [], [start]
    for states in todo:  # grows while it is walked
        row = []
        for byte in examples.tolist():
            reached = {new for s in states for codes, new in nfa.moves[s] if byte in codes}
            following = nfa.closure(reached) | start
            if following not in number:
                number[following] = len(number)
                todo.append(following)
            row.append(number[following])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum(nfa.accepts.get(s, 0) for s in states) for states in todo],
                       np.min_scalar_type((1 << len(triggers)) - 1))
    kinds = accepts
    while True:  # states are alike until a byte class tells them apart
        signature = np.column_stack([kinds, kinds[table]]) if kinds is not accepts else accepts[:, None]
        first, alike = np.unique(signature, axis=0, return_index=True, return_inverse=True)[1:]
        if kinds is not accepts and len(first) == kinds.max() + 1:
            break
        kinds = alike.reshape(-1)
    order = np.argsort(np.argsort(first))  # the start, seen first, becomes state 0
    kinds = order[alike.reshape(-1)]
    first = np.sort(first)
    table = kinds[table[first]]
    return Automaton(byte_class.reshape(-1).astype(np.uint8), table.astype(np.int32), accepts[first])


def triggered(texts: list[bytes], automaton: Automaton) -> np.ndarray:
    """Bit mask of the rules whose trigger occurs in each text, from one pass over all bytes.

    All parts of all texts begin in the start state and are scanned side by side.
    A part whose predecessor ended in another state is scanned again from there,
    only until both scans reach the same state, mostly after a few bytes.
    """
    byte_class, table, accepts = automaton
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    text_starts = np.concatenate([[0], text_ends[:-1]])
    starts = np.union1d(text_starts, np.arange(0, len(data), PART))
    ends = np.append(starts[1:], len(data))
    classes, width = byte_class[data], table.shape[1]
    flat, ending = (table * width).reshape(-1), np.repeat(accepts, width)  # by state times width
    seen = np.zeros(len(starts), accepts.dtype)

    order = np.argsort(starts - ends, kind="stable")  # longest first
    at, lengths = starts[order], (ends - starts)[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # parts longer than each step
    state, found = np.zeros(len(at), np.int32), np.zeros(len(at), accepts.dtype)
    for step, n in enumerate(active.tolist()):
        state[:n] = flat[state[:n] + classes[at[:n] + step]]
        found[:n] |= ending[state[:n]]
    last = np.empty_like(state)
    last[order], seen[order] = state, found

    begun = np.zeros_like(last)
    inside = ~np.isin(starts, text_starts)
    while True:
        before = np.where(inside, np.roll(last, 1), 0)
        parts = np.flatnonzero(before != begun)
        if not len(parts):
            break
        old, new, at = begun[parts], before[parts], starts[parts]
        begun[parts] = new
        while len(parts):
            old, new = flat[old + classes[at]], flat[new + classes[at]]
            seen[parts] |= ending[new]
            at = at + 1
            over = at == ends[parts]
            last[parts[over]] = new[over]
            go = ~over & (old != new)
            parts, old, new, at = parts[go], old[go], new[go], at[go]
    masks = np.zeros(len(texts), accepts.dtype)
    np.bitwise_or.at(masks, np.searchsorted(text_ends, starts, "right"), seen)
    return masks


def exact_spans(text: str, rules: list[tuple[int, str, re.Pattern, int]]) -> list[tuple[int, int, int, str]]:
    """Spans (start, rule number, end, kind) of the given rules in one text, by place."""
    out = []
    for i, kind, pattern, least in rules:
        for match in pattern.finditer(text):
            start, end = match.span(match.re.groups)
            if end - start >= least:
                out.append((match.start(), i, match.end(), kind))
    return sorted(out)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (kind, start, end) of the secrets in a text, by start, then in the order of the rules.

    Places are code points, the end exclusive.  Matches of one rule don't
    overlap, those of several rules may.  Null and empty texts have none.
    """
    automaton = compile_rules([r.trigger for r in rules])
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        full = [(i, r.kind, re.compile(r.pattern, re.ASCII), r.least) for i, r in enumerate(rules)]
        for batch in batches:
            out = []
            for group in text_groups(batch, GROUP_BYTES):
                for one, mask in zip(group, triggered(group, automaton).tolist()):
                    hits = [r for r in full if mask >> r[0] & 1]
                    spans = exact_spans(one.decode("utf-8", "replace"), hits) if hits else []
                    out.append([{"kind": kind, "start": a, "end": b} for a, _, b, kind in spans])
            yield pa.array(out, pa.list_(pa.struct(fields)))

    return found(text.cast("binary"))
