"""Secret scan with one combined automaton.

The rules' patterns are compiled together: subset construction gives one
deterministic automaton for all of them, minimisation merges its equivalent
states, and each text is scanned in a single pass over its bytes. Only where
the automaton reports a hit are the rules' exact spans worked out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as rc, _parser as rp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pageflow.llm.tables import read_table, slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern of a candidate, and how long ``group`` must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # The length is part of the pattern: shorter runs are in every text.
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Kinds beyond the base: a private key's header line, and prefixed service tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("service_token", r"(?:ghp|gho|ghs|glpat|xoxb|xoxp)[_-][A-Za-z0-9-]+", 0, 24),
)
RULES = BASE_RULES + MORE_RULES


class _Fragments:
    """Builds one nondeterministic automaton from parsed patterns."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.step: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.step.append(None)
        return len(self.free) - 1

    def add(self, items, start: int, any_case: bool = False) -> int:
        """Appends parsed ``items`` after ``start``; returns the state behind them."""
        for op, arg in items:
            if op in (rc.LITERAL, rc.IN):
                end = self.state()
                self.step[start] = (self._bytes([(op, arg)] if op is rc.LITERAL else arg, any_case), end)
                # Later parts hang on a fresh state, so that each state has one step at most.
                start = self.state()
                self.free[end].append(start)
            elif op is rc.SUBPATTERN:
                start = self.add(arg[3], start, any_case or bool(arg[1] & re.IGNORECASE))
            elif op is rc.BRANCH:
                end = self.state()
                for branch in arg[1]:
                    begin = self.state()
                    self.free[start].append(begin)
                    self.free[self.add(branch, begin, any_case)].append(end)
                start = end
            elif op is rc.MAX_REPEAT:
                start = self._repeat(*arg, start, any_case)
            else:
                raise ValueError(f"a rule's pattern uses {op}, which automata here do not cover")
        return start

    def _repeat(self, least: int, most, items, start: int, any_case: bool) -> int:
        for _ in range(least):
            start = self.add(items, start, any_case)
        end = self.state()
        self.free[start].append(end)
        if most is rc.MAXREPEAT:
            begin = self.state()
            self.free[end].append(begin)
            self.free[self.add(items, begin, any_case)].append(end)
            after = self.state()
            self.free[end].append(after)
            return after
        for _ in range(most - least):
            begin = self.state()
            self.free[start].append(begin)
            start = self.add(items, begin, any_case)
            self.free[start].append(end)
        return end

    @staticmethod
    def _bytes(items, any_case: bool) -> frozenset[int]:
        found: set[int] = set()
        for op, arg in items:
            found.update([arg] if op is rc.LITERAL else range(arg[0], arg[1] + 1))
        if max(found) > 127:
            raise ValueError("a rule's pattern must be ASCII")
        if any_case:
            found |= {ord(f(chr(b))) for b in found for f in (str.lower, str.upper)}
        return frozenset(found)

    def closure(self, state: int, accepts: set[int]) -> frozenset[int]:
        """What ``state`` reaches without input: states that read a byte or accept."""
        seen, todo = {state}, [state]
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if self.step[s] or s in accepts)


@dataclass(frozen=True)
class Automaton:
    """Transition arrays over byte classes. State 0 means that no candidate is open."""

    classes: bytes  # class of each byte
    width: int
    moves: tuple[int, ...]  # next state times width, at state times width plus class
    first_hit: int  # states from here on report a hit
    stops: bytes  # bytes that lead to state 0 from any state


@lru_cache(maxsize=8)
def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """One minimal automaton that reports candidates of any rule."""
    parts = _Fragments()
    begins, accepts = [], set()
    for rule in rules:
        begin = parts.state()
        begins.append(begin)
        accepts.add(parts.add(rp.parse(rule.pattern), begin))
    # Bytes that every step treats alike share a class.
    sets = sorted({s[0] for s in parts.step if s}, key=sorted)
    kinds = [tuple(b in s for s in sets) for b in range(256)]
    labels = {k: i for i, k in enumerate(dict.fromkeys(kinds))}
    classes = bytes(labels[k] for k in kinds)
    sample = [classes.index(c) for c in range(len(labels))]

    # A candidate may begin at any byte, so the start states belong to every set.
    root = frozenset().union(*(parts.closure(s, accepts) for s in begins))
    steps = {s: ([k for k, byte in enumerate(sample) if byte in step[0]],
                 parts.closure(step[1], accepts))
             for s, step in enumerate(parts.step) if step}
    states, todo, table = {root: 0}, [root], []
    for state in todo:  # grows while new sets turn up
        row = [root] * len(sample)
        for s in state:
            for k in steps[s][0] if s in steps else ():
                row[k] = row[k] | steps[s][1]
        for to in row:
            if to not in states:
                states[to] = len(states)
                todo.append(to)
        table.append([states[to] for to in row])
    moves = np.array(table)
    # Merge states that no further input can tell apart.
    block = np.array([bool(accepts & s) for s in states], dtype=np.int64)
    while True:
        known: dict[bytes, int] = {}
        rows = np.column_stack([block, block[moves]])
        finer = np.array([known.setdefault(row.tobytes(), len(known)) for row in rows])
        if len(known) == block.max() + 1:
            break
        block = finer
    count = int(block.max()) + 1
    one = np.zeros(count, dtype=np.int64)
    one[block] = np.arange(len(block))
    hits = np.zeros(count, dtype=bool)
    hits[block] = [bool(accepts & s) for s in states]
    start = int(block[0])
    order = sorted(range(count), key=lambda b: (b != start, hits[b], b))
    place = np.empty(count, dtype=np.int64)
    place[order] = np.arange(count)
    small = place[block[moves[one[order]]]]
    width = len(labels)
    return Automaton(classes, width, tuple((small * width).ravel().tolist()),
                     int((~hits).sum()) * width,
                     bytes(b for b in range(256) if not small[:, classes[b]].any()))


def scanner(rules: tuple[Rule, ...] = RULES) -> Callable[[bytes], list[tuple[int, int, int]]]:
    """A function from UTF-8 text to its spans (start, rule number, end), in bytes."""
    automaton = compile_rules(rules)
    classes, moves, first_hit = automaton.classes, automaton.moves, automaton.first_hit
    exact = [re.compile(r.pattern.encode()) for r in rules]
    stop = re.compile(b"[" + re.escape(automaton.stops) + b"]")
    stops = frozenset(automaton.stops)

    def next_hit(data: bytes, start: int) -> int:
        state = 0
        for i, c in enumerate(data[start:] if start else data, start):
            state = moves[state + c]
            if state >= first_hit:
                return i
        return -1

    def scan(text: bytes) -> list[tuple[int, int, int]]:
        data, done, spans = text.translate(classes), 0, []
        while (hit := next_hit(data, done)) >= 0:
            # No candidate crosses a stop byte, so the stretch between two of them stands alone.
            begin = hit
            while begin > done and text[begin - 1] not in stops:
                begin -= 1
            found = stop.search(text, hit)
            done = found.start() if found else len(text)
            for k, (rule, pattern) in enumerate(zip(rules, exact)):
                spans += [(m.start(), k, m.end()) for m in pattern.finditer(text, begin, done)
                          if m.end(rule.group) - m.start(rule.group) >= rule.least]
            if done == len(text):
                break
        return sorted(spans)

    return scan


def _in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Byte offsets as code point offsets, in one pass over the text."""
    if text.isascii():
        return spans
    at, chars, seen = {}, 0, 0
    for edge in sorted({e for start, _, end in spans for e in (start, end)}):
        chars += len(text[seen:edge].decode())
        at[edge], seen = chars, edge
    return [(at[start], k, at[end]) for start, k, end in spans]


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                 spans_col: str = "secret_spans", mask: str | None = None) -> DataFrame:
    """Replaces the text by the spans of secrets in it, by start and then in the rules' order.

    Offsets count code points; ``end`` is exclusive. A null text counts as empty and has no
    span. Within a kind, spans are the leftmost ones that do not overlap; those of
    different kinds may. With a ``mask`` the text stays, with the mask in place of every
    stretch that spans cover (null stays null). Other columns stay as they are, but one
    named like ``spans_col`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, spans_col)]
    names = [*others, spans_col, *([text_col] if mask is not None else [])]
    schema = ", ".join(f"`{c}` " + (SPANS if c == spans_col else docs.schema[c].dataType.simpleString())
                       for c in names)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner(rules)
        for batch in slices(batches, text_col):
            found, clean = [], []
            for value in batch.column(text_col).to_pylist():
                text = (value or "").encode()
                spans = scan(text)
                found.append([{"kind": rules[k].kind, "start": a, "end": b}
                              for a, k, b in (_in_characters(text, spans) if spans else ())])
                if mask is not None:
                    clean.append(_redact(text, spans, mask) if spans else value)
            columns = [*batch.columns[:-1], pa.array(found, kind)]
            if mask is not None:
                columns.append(pa.array(clean, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(*(F.col(f"`{c}`") for c in [*others, text_col])).mapInArrow(scan_batches, schema)


def _redact(text: bytes, spans: list[tuple[int, int, int]], mask: str) -> str:
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start].decode(), mask]
        done = max(done, end)
    return "".join([*out, text[done:].decode()])


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts and a digest of the base kinds, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                         spans_col="found")
    base = [r.kind for r in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(count(kind) for kind in base),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))
