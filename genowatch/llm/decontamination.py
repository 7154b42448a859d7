"""Find benchmark passages inside training documents by Wu-Manber search over words.

Windows of 13 consecutive benchmark words are the patterns. A shift table over
word pairs tells how far the search may jump at a position, a hash of the
window's last words selects the patterns to test, and comparing all of a
pattern's words confirms the occurrence. Words are compared by 64-bit hashes.

Items with fewer than 13 words, but not none, are one pattern each; items
without words or text match nothing. Documents without words have no hits.
Repeated items count once by id; an item without an id is listed as ``null``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.llm.text_arrays import ALPHANUMERIC, span_hasher, text_slices, window_hashes, word_spans
from genowatch.session import read_table

WINDOW_WORDS = 13
#: A document is contaminated when benchmark passages cover this share of its words.
CONTAMINATED_PERCENT = 5
#: Benchmark text searched in one pass over the documents; more takes more passes.
BLOCK_CHARS = 32_000_000
_SHIFT_SLOTS = 1 << 18
_SUFFIX_WORDS = 4
_LANE = 128
OVERLAP_TYPE = "struct<n_words: bigint, hits: array<int>, items: array<string>>"


class WordSearch:
    """Wu-Manber search for patterns of one length over arrays of word hashes."""

    def __init__(self, patterns: np.ndarray, owners: np.ndarray):
        """``patterns``: one row of word hashes each; ``owners``: the item number of each row."""
        self.length = length = patterns.shape[1]
        self.block = min(2, length)
        self.suffix = min(_SUFFIX_WORDS, length)
        keys = window_hashes(patterns[:, -self.suffix:].ravel(), self.suffix)[::self.suffix]
        order = np.argsort(keys, kind="stable")
        self.patterns, self.owners, self.keys = patterns[order], owners[order], keys[order]
        self.shift = np.full(_SHIFT_SLOTS, length - self.block + 1, np.int64)
        for end in range(self.block - 1, length):
            words = patterns[:, end - self.block + 1:end + 1]
            blocks = window_hashes(words.ravel(), self.block)[::self.block]
            np.minimum.at(self.shift, self._slots(blocks), length - 1 - end)

    @staticmethod
    def _slots(blocks: np.ndarray) -> np.ndarray:
        return (blocks & np.uint64(_SHIFT_SLOTS - 1)).astype(np.int64)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(last word, item number) of every occurrence; ``bounds`` delimit the texts in ``words``."""
        first = bounds[:-1] + self.length - 1
        lanes = np.maximum(0, -((first - bounds[1:]) // _LANE))
        base = np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(first, lanes) + (np.arange(lanes.sum()) - base) * _LANE
        stop = np.minimum(at + _LANE, np.repeat(bounds[1:], lanes))
        blocks = self._slots(window_hashes(words, self.block))
        found = []
        while len(at):
            jump = self.shift[blocks[at - self.block + 1]]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(found) if found else np.zeros(0, np.int64)
        return self._confirm(words, ends)

    def _confirm(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(ends):
            return ends, ends
        keys = window_hashes(words, self.suffix)[ends - self.suffix + 1]
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        count = high - low
        ends = np.repeat(ends, count)
        tested = np.arange(len(ends)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        for k in range(self.length):
            same = words[ends - k] == self.patterns[tested, self.length - 1 - k]
            ends, tested = ends[same], tested[same]
        return ends, self.owners[tested]


class BenchmarkIndex:
    """The searches for all windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        self.names = np.array([name for name, _ in items], object)
        by_length: dict[int, list] = {}
        done = 0
        for rows, data, offsets in text_slices(pa.array([text for _, text in items], pa.string())):
            starts, ends, text = word_spans(data, offsets, ALPHANUMERIC)
            words = span_hasher(data)(starts, ends)
            bounds = np.searchsorted(text, np.arange(len(offsets)))
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if size := min(window, int(b - a)):
                    views = np.lib.stride_tricks.sliding_window_view(words[a:b], size)
                    by_length.setdefault(size, []).append((views, np.full(len(views), done + k)))
            done = rows.stop
        self.searches = [WordSearch(np.concatenate([p for p, _ in found]), np.concatenate([o for _, o in found]))
                         for found in by_length.values()]

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Per text: its word count, the hit word ranges [start, end, ...] and the items found."""
        counts, hits, items = [], [], []
        for _, data, offsets in text_slices(texts):
            starts, ends, text = word_spans(data, offsets, ALPHANUMERIC)
            words = span_hasher(data)(starts, ends)
            bounds = np.searchsorted(text, np.arange(len(offsets)))
            edges = np.zeros(len(words) + 1, np.int64)
            who, where = [], []
            for search in self.searches:
                last, owner = search.find(words, bounds)
                np.add.at(edges, last - search.length + 1, 1)
                np.add.at(edges, last + 1, -1)
                who.append(owner)
                where.append(text[last] if len(last) else last)
            found: dict[int, set] = {}
            for doc, owner in zip(np.concatenate(where or [bounds[:0]]).tolist(), np.concatenate(who or [bounds[:0]]).tolist(), strict=True):
                found.setdefault(doc, set()).add(str(self.names[owner]))
            covered = np.cumsum(edges[:-1]) > 0
            for doc, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                counts.append(int(b - a))
                items.append(sorted(found.get(doc, ())))
                flips = np.flatnonzero(np.diff(np.concatenate(([False], covered[a:b], [False])))) if doc in found else ()
                hits.append(list(map(int, flips)))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                                          names=["n_words", "hits", "items"])


def _overlap_column(text: Column, items: list[tuple[str, str]], window: int) -> Column:
    index: list[BenchmarkIndex] = []

    @F.arrow_udf(OVERLAP_TYPE)
    def overlaps(texts: pa.Array) -> pa.Array:
        if not index:
            index.append(BenchmarkIndex(items, window))
        return index[0].overlaps(texts)

    return overlaps(text)


def _benchmark_blocks(benchmark: DataFrame, item_id: str, item_text: str):
    """Lists of (id, text) with at most ``BLOCK_CHARS`` characters, or one longer item."""
    block, size = [], 0
    for name, text in benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")), F.col(item_text)).filter(F.col(item_text).isNotNull()).toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


def _hit_words(hits: Column) -> Column:
    """The positions of all words inside the ranges [start, end, start, end, ...]."""
    ranges = F.filter(F.transform(hits, lambda edge, k: F.when(k % 2 == 0, F.sequence(edge, F.get(hits, k + 1) - 1))), lambda r: r.isNotNull())
    return F.flatten(ranges)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, result: str = "overlap", text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Add a struct column ``result``: n_words, n_hit and the sorted ``items`` found in each document.

    The benchmark is searched in blocks of bounded size, one pass over the
    documents for each; hit word ranges of the passes are merged per document.
    """
    passes = []
    for k, items in enumerate(_benchmark_blocks(benchmark, item_id, item_text)):
        passes.append(f"{result}_{k}")
        documents = documents.withColumn(passes[-1], _overlap_column(F.col(text), items, window))
    overlaps = [F.col(p) for p in passes]
    first = overlaps[0]
    if len(passes) == 1:
        n_hit, items = F.aggregate(first["hits"], F.lit(0), lambda total, edge: edge - total), first["items"]
    else:
        n_hit = F.size(F.array_distinct(F.concat(*[_hit_words(o["hits"]) for o in overlaps])))
        items = F.array_sort(F.array_distinct(F.concat(*[o["items"] for o in overlaps])))
    return documents.withColumn(result, F.struct(first["n_words"].alias("n_words"), n_hit.cast("bigint").alias("n_hit"), items.alias("items"))).drop(*passes)


def is_contaminated(overlap: Column) -> Column:
    """Whether benchmark passages cover at least ``CONTAMINATED_PERCENT`` of a document's words."""
    return (overlap["n_hit"] > 0) & (100 * overlap["n_hit"] >= CONTAMINATED_PERCENT * overlap["n_words"])


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark, with a digest of the items found."""
    found = find_benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    overlap = F.col("overlap")
    return found.select("doc_id", overlap["n_words"].alias("n_words"), overlap["n_hit"].alias("n_hit"), F.size(overlap["items"]).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"), is_contaminated(overlap).alias("contaminated"))
