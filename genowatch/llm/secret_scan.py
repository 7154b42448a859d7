"""Find secrets in texts with regular expressions behind a trigram index.

Every rule's pattern yields a Boolean query over three-letter strings that each
match must contain. Texts are indexed block by block: a posting list per
trigram names the rows that hold it, the lists are intersected and united as
the query says, and only the remaining rows are matched. Rules whose pattern
demands no trigram are matched against every text.

Null and empty texts have no secrets. Positions count characters, not bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as ops
from re import _parser as pattern_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.llm.text_arrays import LOWER, text_slices
from genowatch.session import read_table

SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"
_MOST_LITERALS = 64


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` count when their ``group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]+", 32),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def _literals(node) -> set[str] | None:
    """All strings that one pattern element can match, in lower case; None if they are many."""
    kind, value = node
    if kind is ops.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is ops.IN and all(k is ops.LITERAL and v < 128 for k, v in value):
        return {chr(v).lower() for _, v in value}
    if kind is ops.SUBPATTERN:
        return _joined(value[-1])
    if kind is ops.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is ops.MAX_REPEAT and value[:2] == (0, 1):
        part = _joined(value[2])
        return None if part is None else part | {""}
    return None


def _joined(sequence) -> set[str] | None:
    out = {""}
    for node in sequence:
        part = _literals(node)
        if part is None or len(out) * len(part) > _MOST_LITERALS:
            return None
        out = {a + b for a in out for b in part}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all must hold; a clause holds when one of its sets of trigrams is all there."""
    clauses, run = [], {""}
    for node in [*pattern_parser.parse(pattern), None]:
        part = _literals(node) if node else None
        if part is not None and len(run) * len(part) <= _MOST_LITERALS:
            run = {a + b for a in run for b in part}
            continue
        needs = [frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in run]
        if all(needs):
            clauses.append(needs)
        run = {""} if part is None else part
    return clauses


class TrigramIndex:
    """Posting lists of the wanted trigrams over one block of texts."""

    def __init__(self, trigrams: set[str]):
        self.number = {t: k + 1 for k, t in enumerate(sorted(trigrams))}
        self.slots = np.zeros(1 << 24, np.uint16)
        for trigram, k in self.number.items():
            a, b, c = trigram.encode("ascii")
            self.slots[a << 16 | b << 8 | c] = k

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, np.ndarray]:
        low = LOWER[data].astype(np.int32)
        found = self.slots[low[:-2] << 16 | low[1:-1] << 8 | low[2:]] if len(low) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(found)
        rows = np.searchsorted(offsets, at, "right") - 1
        pairs = np.unique(found[at].astype(np.int64) * len(offsets) + rows)
        numbers, rows = np.divmod(pairs, len(offsets))
        cuts = np.flatnonzero(np.diff(numbers)) + 1
        return {int(n[0]): r for n, r in zip(np.split(numbers, cuts), np.split(rows, cuts), strict=True) if len(n)}

    def rows(self, query: list[list[frozenset[str]]], postings: dict[int, np.ndarray], count: int) -> np.ndarray:
        """The rows of a block that satisfy ``query``."""
        rows, none = np.arange(count), np.zeros(0, np.int64)
        for clause in query:
            either = none
            for needs in clause:
                every = rows
                for trigram in needs:
                    every = np.intersect1d(every, postings.get(self.number[trigram], none), assume_unique=True)
                either = np.union1d(either, every)
            rows = either
        return rows


class SecretScanner:
    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = [(k, rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for k, rule in enumerate(rules)]
        self.index = TrigramIndex({t for *_, query in self.rules for clause in query for needs in clause for t in needs})

    def scan(self, texts: pa.Array) -> pa.Array:
        out: list[list] = [[] for _ in range(len(texts))]
        for rows, data, offsets in text_slices(texts):
            postings = self.index.postings(data, offsets)
            strings = texts[rows].to_pylist()
            for order, rule, pattern, query in self.rules:
                for row in self.index.rows(query, postings, len(strings)).tolist():
                    for match in pattern.finditer(strings[row] or ""):
                        if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                            out[rows.start + row].append((match.start(), order, match.end(), rule.kind))
        spans = [[{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)] for found in out]
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


@lru_cache(maxsize=4)
def _scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = DEFAULT_RULES) -> Column:
    """All secrets in ``text`` as (kind, start, end), by start and then in the order of the rules."""

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return _scanner(rules).scan(texts)

    return spans(text)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base rules' spans, and all spans."""
    spans = F.col("found")
    base = F.filter(spans, lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    counts = [_count(spans, rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *counts, F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(spans).alias("spans"))
