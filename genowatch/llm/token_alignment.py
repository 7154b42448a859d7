"""Align the tokens that two vocabularies, A and B, give for the same text.

Tokens are byte ranges. All of a slice of texts are sorted by their start, and
where a start reaches the greatest end so far, a new group begins: there tokens
of both vocabularies end. Within a group every token of A is paired with the
tokens of B it overlaps; the pairs that end at the same byte are links. How
often two ids are linked in the whole corpus shows which tokens correspond.

Slices are stored with the distinct id pairs they hold, so counts are added up
and looked up per slice and not per token. Vocabulary files must be at the same
path on every node. Texts that are null, empty or not given back exactly by the
tokens of both vocabularies have no tokens.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from genowatch.llm.text_arrays import text_slices
from genowatch.llm.token_encoding import vocabulary_path
from genowatch.session import checkpoint_root, fresh_subdir, read_table

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Contractions, words, numbers and marks with a blank before them, and white space: the parts that byte-level pairs are merged in.
_BYTE_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Text of a stored slice; more makes fewer rows to look up, and larger ones.
_CHUNK_BYTES = 1 << 21
_B_BITS = 32
_ARROW = {"groups_sha256": pa.string(), "links": pa.binary()}


class TokenBytes:
    """The bytes of all tokens of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - ends + sizes, sizes)]

    def gives_back(self, ids: np.ndarray, text: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether each text of ``data``, with these sizes, equals its joined tokens; ``text`` numbers the text of every token."""
        right = np.bincount(text, self.sizes[ids], len(sizes)) == sizes
        differs = self.joined(ids[right[text]]) != data[np.repeat(right, sizes)]
        right[np.repeat(np.flatnonzero(right), sizes[right])[differs]] = False
        return right


class ByteVocabulary(TokenBytes):
    """Byte-level pairs from a ``tokenizers`` JSON file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
        others = [b for b in range(256) if b not in printable]
        codes = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        tokens = {i: bytes(codes[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
        super().__init__([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.encoding = Encoding("bytes", pat_str=_BYTE_PARTS, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) if t else [] for t in texts]


class PieceVocabulary(TokenBytes):
    """A ``sentencepiece`` model, which puts a blank before every text by itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        super().__init__([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def _vocabularies(a: str, b: str) -> tuple[ByteVocabulary, PieceVocabulary]:
    return ByteVocabulary(a), PieceVocabulary(b)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B; each side's tokens cover the same bytes from 0 on."""
    ends = np.concatenate((a_ends, b_ends))
    starts = np.concatenate(([0], a_ends[:-1], [0], b_ends[:-1])) if len(ends) else ends
    order = np.lexsort((np.arange(len(ends)) >= len(a_ends), starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(ends), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return groups[:len(a_ends)], groups[len(a_ends):]


def overlapping_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens of A and B in every overlapping pair; all pairs lie within groups."""
    a_starts, b_starts = (np.concatenate(([0], e[:-1])) if len(e) else e for e in (a_ends, b_ends))
    first = np.searchsorted(b_ends, a_starts, "right")
    count = np.searchsorted(b_starts, a_ends, "left") - first
    total = np.cumsum(count)
    return np.repeat(np.arange(len(a_ends)), count), np.arange(count.sum()) + np.repeat(first - total + count, count)


@lru_cache(maxsize=1)
def _decimals(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all numbers below ``count``, left-aligned, and how many each has."""
    names = np.array([str(i) for i in range(count)], "S")
    return names.view(np.uint8).reshape(count, -1), np.char.str_len(names)


def group_texts(a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups as text (``a1,a2|b1;a3|b2``), and where the text of each group in ``last``, the last ones of texts, ends."""
    slots = np.concatenate((np.arange(len(a)) + np.searchsorted(b_groups, a_groups, "left"), np.arange(len(b)) + np.searchsorted(a_groups, b_groups, "right")))
    ids, groups, marks = (np.empty(len(slots), np.int64) for _ in range(3))
    ids[slots], groups[slots] = np.concatenate((a, b)), np.concatenate((a_groups, b_groups))
    marks[slots] = np.repeat((0, 1), (len(a), len(b)))
    digits, sizes = _decimals(1 << 17)
    ends = np.cumsum(sizes[ids] + 1)
    starts = ends - sizes[ids] - 1
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(digits.shape[1]):
        here = sizes[ids] > k
        out[starts[here] + k] = digits[ids[here], k]
    following = np.append(groups[1:], -1)[:len(groups)]
    out[ends - 1] = np.where(following != groups, ord(";"), np.where(np.append(marks[1:], 1)[:len(marks)] != marks, ord("|"), ord(",")))
    return out, ends[np.searchsorted(groups, last, "right") - 1]


def _align_slice(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, a: ByteVocabulary, b: PieceVocabulary) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Per text: tokens of A, tokens of B, groups and links; the digest of its groups; and the id pairs of all links."""
    filled = np.diff(offsets) > 0
    sizes = np.diff(offsets) + filled
    data = np.insert(data, offsets[:-1][filled], 0x20)
    strings = [t or "" for t in texts.to_pylist()]
    ids, text = [], []
    for vocabulary in (a, b):
        found = vocabulary.encode(strings)
        counts = [len(f) if s else 0 for f, s in zip(found, strings, strict=True)]
        ids.append(np.fromiter(chain.from_iterable(f for f, n in zip(found, counts, strict=True) if n), np.int64, sum(counts)))
        text.append(np.repeat(np.arange(len(texts)), counts))
    right = a.gives_back(ids[0], text[0], data, sizes) & b.gives_back(ids[1], text[1], data, sizes) & filled
    (a_ids, b_ids), (a_text, b_text) = ([x[right[t]] for x, t in zip(v, text, strict=True)] for v in (ids, text))
    a_ends, b_ends = np.cumsum(a.sizes[a_ids]), np.cumsum(b.sizes[b_ids])
    a_groups, b_groups = token_groups(a_ends, b_ends)
    left, other = overlapping_tokens(a_ends, b_ends)
    together = a_ends[left] == b_ends[other]
    left, other = left[together], other[together]
    count = len(texts)
    group_text = a_text[np.flatnonzero(np.diff(a_groups, prepend=-1))]
    numbers = np.stack([np.bincount(t, minlength=count) for t in (a_text, b_text, group_text, a_text[left])])
    digests = [""] * count
    rows = np.flatnonzero(right)
    written, ends = group_texts(a_ids, b_ids, a_groups, b_groups, np.cumsum(numbers[2][rows]) - 1)
    start = 0
    for row, end in zip(rows.tolist(), ends.tolist(), strict=True):
        digests[row] = hashlib.sha256(written[start:end - 1]).hexdigest()
        start = end
    return numbers, digests, a_ids[left] << _B_BITS | b_ids[other]


_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def _stored_slice(parts: list[tuple[pa.Array, np.ndarray, list[str], np.ndarray]], number: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The documents of some neighbouring slices, then the distinct id pairs among their links with counts; links are numbers of these pairs."""
    pairs, places, counts = np.unique(np.concatenate([p[3] for p in parts]), return_inverse=True, return_counts=True)
    numbers = np.concatenate([p[1] for p in parts], axis=1)
    ends = 4 * np.cumsum(np.concatenate(([0], numbers[-1])))
    links = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(places.astype(np.int32))])
    documents = {"doc_id": pa.concat_arrays([p[0] for p in parts]), **dict(zip(_NUMBERS, numbers, strict=True)), "groups_sha256": list(chain.from_iterable(p[2] for p in parts)), "links": links}
    for columns, rows in ((documents, len(links)), ({"pair": pairs, "n": counts}, len(pairs))):
        named = {"slice": np.full(rows, TaskContext.get().partitionId() << 32 | number)} | columns
        yield pa.RecordBatch.from_arrays([pa.array(named[f.name], f.type) if f.name in named else pa.nulls(rows, f.type) for f in schema], schema=schema)


def _with_counts(documents: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of one stored slice with the corpus-wide counts of their links."""
    order = np.argsort(known["pair"].to_numpy())
    total, best = known["total"].to_numpy()[order], known["best"].to_numpy()[order]
    count = documents["n_links"].to_numpy()
    links = np.frombuffer(b"".join(documents["links"].to_pylist()), np.int32)
    ends = np.cumsum(count)
    sums = [np.concatenate(([0], np.cumsum(values[links], dtype=np.int64))) for values in (best, total)]
    n_best, count_sum = (s[ends] - s[ends - count] for s in sums)
    return pa.table({name: documents[name] for name in ("doc_id", *_NUMBERS)} | {"n_best": n_best, "count_sum": count_sum, "groups_sha256": documents["groups_sha256"]})


def align_tokens(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document: its tokens of A and B, groups and links, how well the links are supported by the corpus, and a digest of the groups.

    ``n_best`` counts the links whose id pair is the most frequent one of its id
    of B, or as frequent; ``count_sum`` adds up how often each link's pair is linked.
    """
    spark, id_field = documents.sparkSession, documents.schema["doc_id"]
    numbers = StructType.fromDDL("n_a bigint, n_b bigint, n_groups bigint, n_links bigint")
    schema = StructType([*StructType.fromDDL("slice bigint"), StructField("doc_id", id_field.dataType), *numbers, *StructType.fromDDL("groups_sha256 string, links binary, pair bigint, n bigint")])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabularies(a_path, b_path)
        parts, held, number = [], 0, 0
        for batch in batches:
            stored = pa.schema([pa.field(f.name, _ARROW.get(f.name, pa.int64())) for f in schema]).set(1, batch.schema.field(0))
            for rows, data, offsets in text_slices(batch.column(1)):
                parts.append((batch.column(0)[rows], *_align_slice(batch.column(1)[rows], data, offsets, a, b)))
                held += len(data)
                if held >= _CHUNK_BYTES:
                    yield from _stored_slice(parts, number, stored)
                    parts, held, number = [], 0, number + 1
        if parts:
            yield from _stored_slice(parts, number, stored)

    folder = fresh_subdir(checkpoint_root(spark), "token-links")
    documents.select("doc_id", "text").mapInArrow(align, schema).write.parquet(folder)
    held = spark.read.parquet(folder).filter("pair is not null").select("slice", "pair", "n")
    totals = held.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << _B_BITS) - 1))).checkpoint()
    highest = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    found = held.select("slice", "pair").join(known, "pair").groupBy("slice")
    aligned = spark.read.parquet(folder).filter("pair is null").drop("pair", "n").groupBy("slice").cogroup(found)
    return aligned.applyInArrow(_with_counts, StructType([schema["doc_id"], *numbers, *StructType.fromDDL("n_best bigint, count_sum bigint, groups_sha256 string")]))


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents aligned between a byte-level and a piece vocabulary."""
    return align_tokens(read_table(spark, folder, "documents"), vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_VOCABULARY))
