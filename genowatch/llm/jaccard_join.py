"""Join near-duplicate documents by the Jaccard similarity of their word shingles.

The overlap of two documents is an entry of the product of the sparse
document-by-shingle matrix with its transpose. The matrix is multiplied in
blocks, and sizes bound what can still reach the threshold:

1. Columns are dealt into blocks by shingle hash. A document whose number of
   shingles that occur elsewhere is too small for its size is discarded.
2. The remaining documents are grouped by the rare shingles that any two
   similar documents must share (the threshold leaves room for only so many
   others), and groups are dealt into blocks of rows.
3. For each pair of row blocks of a group, overlap counts are accumulated over
   slices of columns and compared with the bound given by the two set sizes.
   A pair of blocks returns the links of a spanning forest, not all its pairs.

Documents with equal shingle sets count once until the end. Sets are told apart
by 64-bit hashes. Null texts and texts without words have an empty set and no
links; rows that share a ``doc_id`` are documents of their own with equal ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.llm.components import connected_components
from genowatch.llm.text_arrays import shingle_sets, text_slices
from genowatch.session import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Shingles compared beyond the fewest that similar sets must share one of, as a part of the set.
_MARGIN = 0.1
_ROWS_PER_BLOCK = 1024
_SHINGLES_PER_BLOCK = 1 << 20
_COLUMNS_AT_ONCE = 4096
_FILTER_WORDS = 1 << 18


def _key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _least_overlap(size: int | np.ndarray) -> np.ndarray:
    """Shingles that a set must share with any similar set."""
    return -((-SIMILAR_PERCENT * size) // 100)


def shingle_set(text: Column) -> Column:
    """The number of shingles of ``text`` and the key of their set (null without words)."""

    @F.arrow_udf("struct<n_shingles: bigint, set_key: bigint>")
    def measure(texts: pa.Array) -> pa.Array:
        sets = [s for _, data, offsets in text_slices(texts) for s in shingle_sets(data, offsets, SHINGLE_WORDS)]
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s) if len(s) else None for s in sets], pa.int64())],
                                          names=["n_shingles", "set_key"])

    return measure(text)


def _distinct_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, np.ndarray]]:
    """The non-empty shingle sets of each slice of texts, by key."""
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            yield {_key(s): s for s in shingle_sets(data, offsets, SHINGLE_WORDS) if len(s)}


def _column_blocks(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Deal the least shingles of each set into blocks, for some thousand sets at a time."""
    kept: dict[int, np.ndarray] = {}
    for sets in _distinct_sets(batches):
        kept.update(sets)
        if sum(map(len, kept.values())) >= 4 * _SHINGLES_PER_BLOCK:
            yield _dealt(kept, blocks)
            kept = {}
    if kept:
        yield _dealt(kept, blocks)


def _dealt(sets: dict[int, np.ndarray], blocks: int) -> pa.RecordBatch:
    """One row per block; a shingle that several of these sets have goes out once, without an owner."""
    keys = np.fromiter(sets, np.int64, len(sets))
    sizes = np.array([len(s) for s in sets.values()], np.int64)
    heads = np.minimum(sizes, sizes - _least_overlap(sizes) + 1 + (sizes * _MARGIN).astype(np.int64))
    shingles = np.concatenate([s[:n] for s, n in zip(sets.values(), heads, strict=True)]) if len(keys) else np.zeros(0, np.uint64)
    rows = np.repeat(np.arange(len(keys)), heads)
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    first = np.concatenate(([True], shingles[1:] != shingles[:-1])) if len(shingles) else np.zeros(0, bool)
    alone = first & np.concatenate((first[1:], [True])) if len(shingles) else first
    local = np.bincount(rows[~alone], minlength=len(keys))
    owners = np.where(alone, rows, -1)[first].astype(np.int32)
    shingles = shingles[first]
    cuts = np.searchsorted(shingles >> np.uint64(65 - blocks.bit_length()), np.arange(blocks + 1, dtype=np.uint64))
    out: dict[str, list] = {"block": [], "shingles": [], "owners": [], "set_keys": [], "sizes": [], "shared": []}
    for block, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        used, at = np.unique(owners[a:b], return_inverse=True)
        lone = used >= 0
        used = used[lone]
        counted = np.flatnonzero(local) if block == 0 else used[:0]
        rows_here = np.union1d(used, counted)
        place = np.concatenate(([-1] * int((~lone).any()), np.searchsorted(rows_here, used))).astype(np.int32)
        out["block"].append(block)
        out["shingles"].append(shingles[a:b].tobytes())
        out["owners"].append(place[at].tobytes() if b > a else b"")
        out["set_keys"].append(keys[rows_here].tobytes())
        out["sizes"].append(sizes[rows_here].tobytes())
        out["shared"].append((local[rows_here] if block == 0 else np.zeros(len(rows_here), np.int64)).tobytes())
    return pa.RecordBatch.from_pydict(out, schema=pa.schema([("block", pa.int32())] + [(c, pa.binary()) for c in list(out)[1:]]))


def _shared_counts(group: pa.Table) -> pa.Table:
    """Per set of a column block: how many of its shingles another set has too."""
    shingles, owners, keys, sizes, shared = [], [], [], [], []
    base = 0
    for row in group.to_batches():
        columns = [row.column(c) for c in ("shingles", "owners", "set_keys", "sizes", "shared")]
        for k in range(row.num_rows):
            s, o, i, n, c = (np.frombuffer(column[k].as_buffer(), kind) for column, kind in zip(columns, (np.uint64, np.int32, np.int64, np.int64, np.int64), strict=True))
            shingles.append(s)
            owners.append(np.where(o < 0, -1, o + base))
            keys.append(i)
            sizes.append(n)
            shared.append(c)
            base += len(i)
    shingle, owner = np.concatenate(shingles), np.concatenate(owners)
    key, size, count = np.concatenate(keys), np.concatenate(sizes), np.concatenate(shared)
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    if len(shingle):
        starts = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
        who = np.where(owner < 0, np.iinfo(np.int64).min, key[owner])
        several = (np.minimum.reduceat(who, starts) != np.maximum.reduceat(who, starts)) | (np.minimum.reduceat(owner, starts) < 0)
        hit = np.repeat(several, np.diff(np.append(starts, len(shingle)))) & (owner >= 0)
        count = count + np.bincount(owner[hit], minlength=len(key))
    some = count > 0
    return pa.table({"set_key": key[some], "size": size[some], "shared": count[some]})


def _sets_with_partners(texts: DataFrame) -> DataFrame:
    """Keys of the sets that share enough of their least shingles with others to reach the threshold.

    There are a few column blocks for each shuffle partition of the session.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(64, 1 << (2 * partitions).bit_length())
    blocks = texts.mapInArrow(lambda batches: _column_blocks(batches, count), "block int, shingles binary, owners binary, set_keys binary, sizes binary, shared binary")
    counts = blocks.groupBy("block").applyInArrow(_shared_counts, "set_key bigint, size bigint, shared bigint")
    least_margin = F.floor(F.col("size") * (SIMILAR_PERCENT / 100) * _MARGIN)
    return counts.groupBy("set_key").agg(F.max("size").alias("size"), F.sum("shared").alias("shared")).filter(F.col("shared") >= F.greatest(F.lit(1), least_margin)).select("set_key")


def _selected_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each wanted set once: set_key, n, shingles. A bit table of fixed size spares most other sets the shuffle."""
    slots = wanted.selectExpr(f"cast(pmod(set_key, {_FILTER_WORDS * 64}) as int) as slot")
    bits = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits")).toPandas()
    table = np.zeros(_FILTER_WORDS, np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _distinct_sets(batches):
            own = {k: s for k, s in sets.items() if table[k % (_FILTER_WORDS * 64) // 64] >> (k % 64) & 1}
            yield pa.RecordBatch.from_pydict({"set_key": list(own), "n": [len(s) for s in own.values()], "shingles": [s.view(np.int64) for s in own.values()]},
                                             schema=pa.schema([("set_key", pa.int64()), ("n", pa.int64()), ("shingles", pa.list_(pa.int64()))]))

    found = texts.mapInArrow(select, "set_key bigint, n bigint, shingles array<bigint>")
    return found.join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"])


def _groups(sets: DataFrame) -> DataFrame:
    """Map set keys to groups such that similar sets are always in one group.

    Ordered by how many sets have them, rarest first, two similar sets share
    one of their first shingles; all sets with such a shingle form a group.
    """
    entries = sets.select("set_key", "n", F.explode("shingles").alias("shingle"))
    counts = entries.groupBy("shingle").agg(F.count("*").alias("df")).filter("df > 1")
    shared = entries.join(counts, "shingle").groupBy("set_key", "n").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared"))
    least = F.ceil(F.col("n") * SIMILAR_PERCENT / 100)
    room = F.col("n") - least + 1 - (F.col("n") - F.size("shared"))
    first = shared.filter(room > 0).select("set_key", F.explode(F.slice("shared", 1, room.cast("int"))["shingle"]).alias("shingle"))
    leaders = first.groupBy("shingle").agg(F.min("set_key").alias("leader"), F.count("*").alias("sets")).filter("sets > 1")
    return connected_components(first.join(leaders, "shingle").select("set_key", "leader"))


def _row_blocks(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Every set once for each pair of row blocks that its group needs."""
    groups = groups.select(F.col("node").alias("set_key"), F.col("root").alias("group"))
    members = sets.join(groups.union(groups.select("group", "group").distinct()), "set_key")
    sizes = members.groupBy("group").agg(F.greatest(F.ceil(F.count("*") / _ROWS_PER_BLOCK), F.ceil(F.sum("n") / _SHINGLES_PER_BLOCK)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    return members.join(sizes, "group").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set_key", "n", "shingles")


def overlap_links(keys: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Links of a spanning forest of the similar sets; ``shingles`` holds the sets one after another."""
    rows = np.repeat(np.arange(len(keys)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    first = np.concatenate(([True], shingles[1:] != shingles[:-1]))
    column = np.cumsum(first) - 1
    several = np.bincount(column)[column] > 1
    rows, column = rows[several], (np.cumsum(first & several) - 1)[several]
    overlap = np.zeros((len(keys), len(keys)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (start, start + _COLUMNS_AT_ONCE))
        here, at = np.unique(rows[a:b], return_inverse=True)
        part = np.zeros((len(here), _COLUMNS_AT_ONCE), np.float32)
        part[at, column[a:b] - start] = 1
        overlap[np.ix_(here, here)] += part @ part.T
    linked = overlap * (100 + SIMILAR_PERCENT) >= SIMILAR_PERCENT * np.add.outer(sizes, sizes)
    left, links = np.ones(len(keys), bool), []
    for root in range(len(keys)):
        if left[root]:
            left[root] = False
            reach = np.array([root])
            while len(reach):
                new = np.flatnonzero(linked[reach].any(axis=0) & left)
                left[new] = False
                links += [(keys[root], keys[k]) for k in new]
                reach = new
    return np.array(links, np.int64).reshape(-1, 2)


def _block_links(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    shingles = np.asarray(pa.concat_arrays([c.flatten() for c in group["shingles"].chunks])).view(np.uint64)
    links = overlap_links(np.asarray(group["set_key"]), np.asarray(group["n"]), shingles)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def similar_sets(texts: DataFrame) -> DataFrame:
    """Map shingle-set keys of a one-column DataFrame of texts to the ``root`` of their component of similar sets."""
    wanted = _sets_with_partners(texts).checkpoint()
    sets = _selected_sets(texts, wanted).checkpoint()
    # dealt by all three, so that the pairs of blocks of a large group go to different tasks
    pairs = _row_blocks(sets, _groups(sets)).repartition("group", "low", "high").groupBy("group", "low", "high")
    return connected_components(pairs.applyInArrow(_block_links, "a bigint, b bigint"))


def near_duplicate_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``, the least id that links reach."""
    measured = documents.select(F.col(doc_id).alias("doc_id"), shingle_set(F.col(text)).alias("s")).select("doc_id", "s.n_shingles", "s.set_key")
    components = similar_sets(documents.select(text))
    rooted = measured.join(components.select(F.col("node").alias("set_key"), "root"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key")).checkpoint()
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")).filter("root is not null").checkpoint()
    return rooted.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: each group keeps the row with the least id, and of rows with that id the least by text.

    Documents with an empty set are no duplicates and all stay.
    """
    rows = documents.withColumn("_row", F.xxhash64("doc_id", "text")).withColumn("_set", shingle_set(F.col("text"))["set_key"])
    roots = similar_sets(documents.select("text")).toDF("_node", "_root")
    keys = rows.select("doc_id", "_row", "_set").filter("_set is not null").join(roots, F.col("_set") == F.col("_node"), "left")
    first = keys.groupBy(F.coalesce("_root", "_set").alias("_group")).agg(F.min(F.struct("doc_id", "_row")).alias("_first")).select("_first._row")
    chosen = rows.join(first, "_row", "left_semi").dropDuplicates(["_row"])
    return chosen.unionByName(rows.filter("_set is null")).select(*documents.columns)


def document_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicate_documents(read_table(spark, folder, "documents"))
