"""Near-duplicate groups by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.llm.components import components
from bakeline.llm.shared import documents, few_rows, pinned, roots, utf8

SEED = 42
#: Groups up to this size are compared pair by pair, in blocks of this many pairs.
DENSE, PAIRS = 1 << 16, 1 << 21


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, as an unsigned number.

    Lower-cases A-Z only; words are split at ASCII white space. A bit is set
    if it is set in over half of the shingles' XXH64 values. Fewer words than
    a shingle make one shingle; no words make fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle, len(words)) - 1 :]
    pieces = map(joined.__getitem__, map(slice, starts[: len(ends)].tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(ends))
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 16384):
        bits = np.unpackbits(hashes[at : at + 16384].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_in += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(set_in * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add ``fingerprint_``, the SimHash of each row's whole text as a signed
    long, in place of any column of that name. Null texts count as empty."""
    docs = docs.drop("fingerprint_")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            raw, at = utf8(batch.column(place))
            data = raw.tobytes()
            found = np.fromiter((fingerprint(data[a:b], shingle) for a, b in zip(at[:-1].tolist(), at[1:].tolist())), np.uint64, len(at) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], names=[*batch.schema.names, "fingerprint_"])

    place = docs.columns.index("text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(hashed, f"{kinds}, fingerprint_ bigint")


def posting_bytes(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which two fingerprints within
    ``distance`` bits surely share.

    They share at least 8 - distance of their 8 positional bytes. The sets
    are one smaller than that where this lists fewer of them: any five
    positions, say, hold one of 14 sets of four."""
    least = 8 - distance
    wanted = [set(x) for x in combinations(range(8), least)]
    chosen: list[tuple[int, ...]] = []
    sets = list(combinations(range(8), max(1, least - 1)))
    while wanted:
        best = max(sets, key=lambda s: sum(x.issuperset(s) for x in wanted))
        chosen.append(best)
        wanted = [x for x in wanted if not x.issuperset(best)]
    return chosen


def _near(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect one posting list's fingerprints as their near pairs
    do, at most one for each.

    Tallies the positional bytes that two fingerprints share and verifies the
    bit distance where there are enough. A list too long for that looks up
    every value within the distance instead, which takes time in proportion."""
    size = len(values)
    label = np.arange(size)

    def join(a: np.ndarray, b: np.ndarray) -> None:
        nonlocal label
        apart = label[a] != label[b]
        if apart.any():
            label = roots(size, np.concatenate([np.arange(size), a[apart]]), np.concatenate([label, b[apart]]))

    if size <= DENSE:
        lanes = values.view(np.uint8).reshape(-1, 8)
        rows = max(1, PAIRS // size)
        for at in range(0, size, rows):
            some = slice(at, min(at + rows, size))
            shared = np.zeros((some.stop - at, size - at), np.uint8)
            for lane in range(8):
                shared += lanes[some, lane, None] == lanes[None, at:, lane]
            a, b = np.nonzero(shared >= 8 - distance)
            a, b = a + at, b + at
            close = (a < b) & (np.bitwise_count(values[a] ^ values[b]) <= distance)
            join(a[close], b[close])
    else:
        order = np.argsort(values)
        ranked = values[order]
        for bits in range(1, distance + 1):
            for flipped in combinations(range(64), bits):
                other = ranked ^ np.uint64(sum(1 << x for x in flipped))
                at = np.minimum(np.searchsorted(ranked, other), size - 1)
                hit = np.flatnonzero(ranked[at] == other)
                join(order[hit], order[at[hit]])
    moved = np.flatnonzero(label != np.arange(size))
    return moved, label[moved]


def fingerprint_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that join distinct fingerprints into near groups.

    An inverted index lists fingerprints by the values of some positional
    bytes (see ``posting_bytes``). Each list yields at most one link for each
    of its members, however many pairs in it are near."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            edge = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(keys)]])
            links: list[tuple[np.ndarray, np.ndarray]] = []
            two = starts[ends - starts == 2]
            two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= distance]
            links.append((values[two], values[two + 1]))
            for a, b in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
                x, y = _near(values[a:b], distance)
                links.append((values[a:b][x], values[a:b][y]))
            a, b = (np.concatenate([x[i] for x in links]).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
            if sum(len(x) for x, _ in held) >= 1 << 19:
                keys, values = (np.concatenate([x[i] for x in held]) for i in (0, 1))
                whole = int(np.searchsorted(keys, keys[-1]))  # the last list may go on
                yield from lists(keys[:whole], values[:whole]) if whole else ()
                held = [(keys[whole:], values[whole:])]
        if held:
            keys, values = (np.concatenate([x[i] for x in held]) for i in (0, 1))
            yield from lists(keys, values)

    value = F.col("fingerprint_")
    keys: list[Column] = []
    for number, chosen in enumerate(posting_bytes(distance)):
        mask = sum(0xFF << (8 * x) for x in chosen)
        mask = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(mask))))
    posts = fingerprints.select(F.explode(F.array(*keys)).alias("key"), value.alias("value"))
    return posts.repartition("key").sortWithinPartitions("key", "value").mapInArrow(linked, "a bigint, b bigint")


def near_groups(docs: DataFrame, distance: int = 3) -> DataFrame:
    """Group of each distinct fingerprint of ``docs`` (doc_id, fingerprint_).

    Returns fingerprint_, root and component_id. Two fingerprints have the same
    root exactly if links of at most ``distance`` differing bits connect them.
    The component_id is the group's smallest doc_id: null if it has none, and
    not unique where groups share a doc_id."""
    distinct = pinned(docs.groupBy("fingerprint_").agg(F.min("doc_id").alias("first")))
    linked = components(fingerprint_links(distinct.select("fingerprint_"), distance))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint_"), "fingerprint_", "left")
    rooted = pinned(rooted.select("fingerprint_", "first", F.coalesce("root", "fingerprint_").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint_", "root", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Equal texts share a fingerprint; texts without words, null ones too, all
    have fingerprint zero and are linked like any others."""
    marked = pinned(with_fingerprints(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "fingerprint_"))
    shown = F.lower(F.lpad(F.hex("fingerprint_"), 16, "0"))
    return marked.join(near_groups(marked), "fingerprint_").select("doc_id", shown.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` but one only of each near-duplicate group.

    The one with the smallest doc_id stays, and one row of those that share
    it. Rows without a doc_id stay only in a group where no row has one."""
    key = F.struct(F.isnull("doc_id").alias("none"), "doc_id", F.xxhash64("text", "source").alias("digest"), F.monotonically_increasing_id().alias("row"))
    marked = pinned(with_fingerprints(docs, shingle).withColumn("key_", key))
    grouped = marked.select("doc_id", "fingerprint_", "key_")
    chosen = grouped.join(near_groups(grouped, distance), "fingerprint_").groupBy("root").agg(F.min("key_").alias("key_"))
    return marked.join(chosen.select("key_"), "key_", "left_semi").select(*docs.columns)
