"""FracMinHash sketches of DNA sequences for approximate genome similarity.

Every k-mer made only of ``A``, ``C``, ``G`` and ``T`` (either case) is read in
its canonical form (the lesser of the k-mer and its reverse complement in
2-bit code), hashed with a 64-bit mixer, and kept when the unsigned hash falls
below ``2**64 / scaled``. The kept hashes of a genome are a uniform, fixed-rate
sample of its k-mers, so the share of hashes two sketches have in common
estimates the share of k-mers their genomes have in common, and a sketch grows
with the genome instead of having a fixed size. A second, sparser threshold
marks the marker hashes used for quick screening.

Hashing runs in ``mapInPandas`` tasks, vectorized with numpy over each
sequence (k vector steps per sequence, no per-k-mer Python); Spark partitions
the sequences and removes repeated hashes with one aggregate. Sessions built
with ``session.build_session`` bound Arrow batches in bytes, so a batch of
long genomes stays small in the Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: k-mer length (k-mers up to 32 bases fit one 64-bit code).
DEFAULT_K = 21
#: Keep one k-mer hash in this many (the sketch compression of the refresh job).
DEFAULT_SCALED = 20
#: Marker hashes for screening: one k-mer hash in this many (the refresh job's marker density).
DEFAULT_MARKER_SCALED = 50

SKETCH_SCHEMA = "genome_id string, hash long, is_marker boolean"

# 2-bit base codes: A=0, C=1, G=2, T=3 (either case); every other byte is invalid (255).
_CODES = np.full(256, 255, dtype=np.uint8)
for _base, _code in zip(b"ACGTacgt", (0, 1, 2, 3, 0, 1, 2, 3)):
    _CODES[_base] = _code

_MIX1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX2 = np.uint64(0xC4CEB9FE1A85EC53)
_S33 = np.uint64(33)


def max_hash(scaled: int) -> int:
    """The exclusive upper bound of kept hashes for a compression of ``scaled``."""
    if scaled < 1:
        raise ValueError("scaled must be at least 1")
    return (1 << 64) // scaled


def mix64(values: np.ndarray) -> np.ndarray:
    """The 64-bit finalizer of MurmurHash3 applied to every value (wrapping arithmetic)."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> _S33
    h *= _MIX1
    h ^= h >> _S33
    h *= _MIX2
    h ^= h >> _S33
    return h


def canonical_kmer_codes(sequence: str, k: int = DEFAULT_K) -> np.ndarray:
    """2-bit codes of the canonical form of every all-ACGT k-mer of ``sequence``, in order."""
    if not 1 <= k <= 32:
        raise ValueError("k must be between 1 and 32")
    codes = _CODES[np.frombuffer(sequence.encode("ascii", "replace"), dtype=np.uint8)]
    n = codes.size - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    invalid = np.concatenate(([0], np.cumsum(codes == 255)))
    clean = (invalid[k:] - invalid[:-k]) == 0
    c = np.where(codes == 255, 0, codes).astype(np.uint64)
    forward = np.zeros(n, dtype=np.uint64)
    reverse = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        window = c[j:j + n]
        forward = (forward << np.uint64(2)) | window
        reverse |= (np.uint64(3) - window) << np.uint64(2 * j)
    return np.minimum(forward, reverse)[clean]


def sketch_hashes(sequence: str, k: int = DEFAULT_K, scaled: int = DEFAULT_SCALED,
                  marker_scaled: int = DEFAULT_MARKER_SCALED) -> tuple[np.ndarray, np.ndarray]:
    """Distinct kept hashes of one sequence (as signed 64-bit values) and their marker flags."""
    hashes = np.unique(mix64(canonical_kmer_codes(sequence, k)))
    # compare with the largest kept value, which fits 64 bits even when scaled is 1
    kept = hashes[hashes <= np.uint64(max_hash(scaled) - 1)]
    markers = kept <= np.uint64(max_hash(marker_scaled) - 1)
    return kept.view(np.int64), markers


def _sketch_batches(batches: Iterable, k: int, scaled: int, marker_scaled: int) -> Iterable:
    import pandas as pd

    for pdf in batches:
        ids, hashes, markers = [], [], []
        for genome_id, sequence in zip(pdf["genome_id"], pdf["sequence"]):
            if sequence is None:
                continue
            h, m = sketch_hashes(sequence, k, scaled, marker_scaled)
            ids.append(np.full(h.size, genome_id, dtype=object))
            hashes.append(h)
            markers.append(m)
        if ids:
            yield pd.DataFrame({"genome_id": np.concatenate(ids), "hash": np.concatenate(hashes),
                                "is_marker": np.concatenate(markers)})


def sketch_sequences(df: DataFrame, id_col: str = "genome_id", seq_col: str = "sequence",
                     k: int = DEFAULT_K, scaled: int = DEFAULT_SCALED,
                     marker_scaled: int = DEFAULT_MARKER_SCALED) -> DataFrame:
    """Sketch index rows ``(genome_id, hash, is_marker)``, one per distinct kept hash of a genome.

    A genome may span several rows (the segments of an assembly); k-mers never
    cross a row boundary. Rows with a null sequence contribute nothing.
    """
    max_hash(scaled)
    max_hash(marker_scaled)
    rows = df.select(F.col(id_col).cast("string").alias("genome_id"), F.col(seq_col).alias("sequence"))
    hashed = rows.mapInPandas(lambda it: _sketch_batches(it, k, scaled, marker_scaled), SKETCH_SCHEMA)
    return hashed.groupBy("genome_id", "hash").agg(F.bool_or("is_marker").alias("is_marker"))


def sketch_summary(index: DataFrame) -> DataFrame:
    """Kept hashes and marker hashes per genome of a sketch index."""
    return index.groupBy("genome_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_hashes"),
        F.count_if("is_marker").cast("long").alias("n_markers"))
