"""Removing long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is judged where its text is rarest to fall: its
anchor is the short run of bytes inside it that hashes lowest. Equal strings
have equal anchors with equal surroundings on the longer side, so only texts
around places where both occur again are compared. They are compared by
merging Burrows-Wheeler transforms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.llm.shared import blocks, documents, few_rows, pinned, utf8
from bakeline.llm.vectors import whole_groups

LENGTH, ANCHOR = 400, 64
#: Symbols that a string is read as, and bytes of text merged at once.
SYMBOLS, TOGETHER = 4, 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(17).integers(1, 1 << 63, 256).astype(np.uint64)
_PLACE = 22
_AT = np.uint64((1 << _PLACE) - 1)


def gram_hashes(raw: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hash of the run of each given length that starts at each byte.

    Runs of twice a length hash as the first half times a power of the base
    plus the second, and other lengths from such runs. Runs past the end are
    left out."""
    power = {1: _BYTES[raw]}
    size = 1
    while size * 2 <= max(lengths):
        one = power[size]
        scale = np.uint64(pow(_BASE, size, 1 << 64))
        power[size * 2] = one[: max(0, len(one) - size)] * scale + one[size:]
        size *= 2
    out = []
    for length in lengths:
        total, done = None, 0
        for part in (1 << b for b in reversed(range(length.bit_length())) if length >> b & 1):
            count = max(0, len(raw) - length + 1)
            piece = power[part][done : done + count]
            total = piece.copy() if total is None else total * np.uint64(pow(_BASE, part, 1 << 64)) + piece
            done += part
        out.append(total)
    return out


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(_BASE)
    return value ^ (value >> np.uint64(29))


def anchored_runs(raw: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor and the side it lies on.

    Returns row, first and last start within the row, a hash of the anchor
    with the bytes on its longer side that all the run's strings hold, and a
    digest of all bytes that they cover. The side keeps a short passage that
    is common everywhere from gathering all its surroundings at one key."""
    none = np.zeros(0, np.int64)
    if len(raw) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    anchors, strings = gram_hashes(raw, ANCHOR, length)
    width = length - ANCHOR + 1
    ranked = (_mixed(anchors) & ~_AT) | np.arange(len(anchors), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // width) * width, ~np.uint64(0))
    padded[: len(ranked)] = ranked
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, 1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    count = len(strings)
    lowest = (np.minimum(back[:count], ahead[width - 1 : width - 1 + count]) & _AT).astype(np.int64)
    inside = np.ones(count, bool)
    for end in offsets[1:-1]:  # strings never cross from one row into the next
        inside[max(0, end - length + 1) : end] = False
    half = (length - ANCHOR) // 2
    before = lowest - np.arange(count) > half
    edge = np.ones(count, bool)
    edge[1:] = (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1]) | (before[1:] != before[:-1])
    first = np.flatnonzero(edge)
    last = np.concatenate([first[1:], [count]]) - 1
    first, last = first[inside[first]], last[inside[first]]
    row = np.searchsorted(offsets, first, "right") - 1
    # a run spans less than one string's length, so its outer strings cover it
    digest = _mixed(_mixed(strings[first]) * np.uint64(3) + strings[last] + (last - first).astype(np.uint64))
    held = lowest[first] - half * before[first]
    around = np.zeros(len(first), np.uint64)
    for step in (*range(0, half, ANCHOR), half):
        around = _mixed(around * np.uint64(3) + anchors[held + step])
    return row, first - offsets[row], last - offsets[row], around, digest


def repeated_starts(raw: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Marks each byte where a string starts that also starts elsewhere.

    ``raw`` holds texts of ``length`` bytes or more, each closed by one more
    byte, where its empty suffix stands. Each is read as strings
    over an alphabet of blocks, one string for every offset within a block, so
    that ``SYMBOLS`` blocks make up ``length`` bytes. Two shards of the texts
    get their Burrows-Wheeler transforms. These are merged by refining the
    interleave of the two: sorting it stably by the symbols before it orders
    it by one symbol more, and never sorts suffixes anew. Suffixes still in
    one interval after all symbols share ``length`` bytes."""
    block = length // SYMBOLS
    grams, strings = gram_hashes(raw, block, length)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    begins = np.repeat(offsets[:-1], np.diff(offsets))
    at = np.arange(len(raw))
    name = np.zeros(len(raw), np.uint32)  # 0 ends a string
    full = at + block < ends
    name[full] = (_mixed(grams[at[full]]) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    before = np.zeros(len(raw), np.uint32)
    inner = at - block >= begins
    before[inner] = name[at[inner] - block]
    middle = int(offsets[len(offsets) // 2])

    def by_symbol(symbols: np.ndarray) -> np.ndarray:
        low = np.argsort(symbols.astype(np.uint16), kind="stable")
        return low[np.argsort((symbols >> np.uint32(16)).astype(np.uint16)[low], kind="stable")]

    def suffixes(start: int, stop: int) -> np.ndarray:
        order = np.arange(start, stop)
        for depth in reversed(range(SYMBOLS)):
            there = order + depth * block
            symbols = np.where(there < ends[order], name[np.minimum(there, len(raw) - 1)], np.uint32(0))
            order = order[by_symbol(symbols)]
        return order

    shards = [suffixes(0, middle), suffixes(middle, len(raw))]
    transforms = [before[s] for s in shards]
    second = np.arange(len(raw)) >= middle
    interval = np.zeros(len(raw), np.int64)
    for _ in range(SYMBOLS):
        symbols = np.empty(len(raw), np.uint32)
        symbols[~second], symbols[second] = transforms
        order = by_symbol(symbols)
        second, symbols, interval = second[order], symbols[order], interval[order]
        new = np.zeros(len(raw), np.int64)
        new[1:] = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(new)
    merged = np.empty(len(raw), np.int64)
    merged[~second], merged[second] = shards
    whole = merged + length < ends[merged]
    kept, interval = merged[whole], interval[whole]
    same = (interval[1:] == interval[:-1]) & (strings[kept[1:]] == strings[kept[:-1]])
    out = np.zeros(len(raw), bool)
    out[kept[1:][same]] = True
    out[kept[:-1][same]] = True
    return out


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans (doc, key, start, end) covered by repeated strings.

    ``docs`` has doc and key, which name a text, and text. Spans may overlap
    and come more than once."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, 2048):
            doc, key = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            raw, offsets = utf8(batch.column(2))
            found = []
            for a, b in blocks(offsets, 1 << 18):
                size = int(offsets[b] - offsets[a])
                step = (1 << _PLACE) - length  # a longer text goes in pieces that overlap
                for at in range(0, max(size - length + 1, 1), step):
                    piece = raw[offsets[a] + at : min(offsets[a] + at + step + length - 1, offsets[b])]
                    bounds = offsets[a : b + 1] - offsets[a] if size <= step else np.array([0, len(piece)])
                    row, first, last, anchor, digest = anchored_runs(piece, bounds, length)
                    found.append((row + a, first + at, last + at, anchor, digest))
            if not found:
                continue
            row, first, last, anchor, digest = (np.concatenate([f[i] for f in found]) for i in range(5))
            # Of equal runs in a batch, one stands for all at its anchor. The
            # others are known to be repeated and go anywhere.
            _, lead, same, number = np.unique(_mixed(anchor) ^ digest, return_index=True, return_inverse=True, return_counts=True)
            again = number[same] > 1
            other = np.ones(len(row), bool)
            other[lead] = False
            anchor[other] = _mixed(_mixed(key[row[other]].view(np.uint64)) + first[other].astype(np.uint64))
            columns = [doc[row], key[row], anchor.view(np.int64), digest.view(np.int64), first.astype(np.int32), last.astype(np.int32), again]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "key", "anchor", "digest", "first", "last", "again"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, "anchor", 1 << 18):
            digest = table.column("digest").to_numpy()
            new = np.ones(len(digest), bool)
            new[1:] = digest[1:] != digest[:-1]
            new[at[:-1]] = True
            group = np.cumsum(new) - 1
            again = (np.bincount(group)[group] > 1) | table.column("again").to_numpy()
            differ = np.repeat(np.add.reduceat(new, at[:-1], dtype=np.int64) > 1, np.diff(at))
            compare = new & differ
            out = table.select(["doc", "key", "anchor", "first", "last"]).append_column("again", pa.array(again)).append_column("compare", pa.array(compare))
            yield from out.filter(pa.array(again | compare)).combine_chunks().to_batches()

    found = docs.mapInArrow(runs, "doc bigint, key bigint, anchor bigint, digest bigint, first int, last int, again boolean")
    sorted_runs = found.repartition("anchor").sortWithinPartitions("anchor", "digest")
    judged = pinned(sorted_runs.mapInArrow(judge, "doc bigint, key bigint, anchor bigint, first int, last int, again boolean, compare boolean"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            raw, offsets = utf8(batch.column(2))
            lists = batch.column(3)
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            runs = lists.flatten()
            anchor, first, last = (runs.field(i).to_numpy() for i in range(3))
            start = offsets[row] + first
            slices = [raw[a:b].tobytes() + b"\0" for a, b in zip(start.tolist(), (start + last - first + length).tolist())]
            for at in range(0, len(slices), 4096):
                some = slice(at, at + 4096)
                columns = [anchor[some], batch.column(0).to_numpy()[row[some]], batch.column(1).to_numpy()[row[some]], first[some]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(slices[some], pa.binary())], names=["anchor", "doc", "key", "first", "bytes"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(few_rows(batches), "anchor", TOGETHER // (length + length // 2)):
            texts = table.column("bytes").combine_chunks().cast(pa.large_binary())
            _, where, data = texts.buffers()
            where = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            marks = repeated_starts(np.frombuffer(data, np.uint8)[where[0] : where[-1]], where - where[0], length)
            edge = np.diff(np.concatenate([[0], marks.view(np.int8), [0]]))
            start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)  # no run reaches a text's last bytes
            row = np.searchsorted(where - where[0], start, "right") - 1
            base = table.column("first").to_numpy()[row] - (where[row] - where[0])
            columns = [table.column("doc").to_numpy()[row], table.column("key").to_numpy()[row], (start + base).astype(np.int32), (end - 1 + length + base).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "key", "start", "end"])

    lists = judged.where("compare").groupBy("doc", "key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    slices = docs.join(lists, ["doc", "key"]).select("doc", "key", "text", "runs").dropDuplicates(["doc", "key"])
    slices = slices.mapInArrow(cut, "anchor bigint, doc bigint, key bigint, first int, bytes binary")
    merged = slices.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(merge, "doc bigint, key bigint, start int, end int")
    return judged.where("again").select("doc", "key", F.col("first").alias("start"), (F.col("last") + length).alias("end")).union(merged)


def without_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """Cut every repeated string of ``length`` bytes out of the texts.

    Adds n_bytes_, n_removed_, n_spans_ and kept_ to the rows of ``docs``, in
    place of columns of these names.
    kept_ is binary, as a cut may split a character, or else text without
    such characters. Strings are judged on the input and
    within texts; a null text is empty. Equal rows are two occurrences each."""
    docs = docs.drop("n_bytes_", "n_removed_", "n_spans_", "kept_")
    named = docs.withColumns({"doc_of_": F.coalesce("doc_id", F.lit(-1)).cast("bigint"), "key_of_": F.xxhash64("doc_id", "text")})
    spans = pinned(repeated_spans(named.select(F.col("doc_of_").alias("doc"), F.col("key_of_").alias("key"), "text"), length))
    lists = spans.groupBy(F.col("doc").alias("doc_of_"), F.col("key").alias("key_of_")).agg(F.collect_list(F.struct("start", "end")).alias("spans_"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            raw, offsets = utf8(batch.column(place))
            lists = batch.column(batch.num_columns - 1)
            n_removed, n_spans, texts = [], [], []
            for row, spans in enumerate(lists):
                text = raw[offsets[row] : offsets[row + 1]]
                if spans.is_valid:
                    edge = np.zeros(len(text) + 1, np.int64)
                    np.add.at(edge, spans.values.field(0).to_numpy(), 1)
                    np.add.at(edge, spans.values.field(1).to_numpy(), -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    n_removed.append(int(gone.sum()))
                    n_spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                    text = text[~gone]
                else:
                    n_removed.append(0)
                    n_spans.append(0)
                texts.append(text.tobytes().decode(errors="ignore") if as_text else text.tobytes())
            columns = [pa.array(np.diff(offsets)), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(texts, pa.string() if as_text else pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], "n_bytes_", "n_removed_", "n_spans_", "kept_"])

    place = docs.columns.index("text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    joined = named.join(lists, ["doc_of_", "key_of_"], "left").select(*docs.columns, "spans_")
    return joined.mapInArrow(kept, f"{kinds}, n_bytes_ bigint, n_removed_ bigint, n_spans_ bigint, kept_ {'string' if as_text else 'binary'}")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes.

    Where a cut splits a character, ``kept_text`` shows a replacement mark."""
    cut = without_repeats(documents(spark, data_dir).select("doc_id", "text"))
    names = {c: F.col(f"{c}_") for c in ("n_bytes", "n_removed", "n_spans")}
    return cut.select("doc_id", *(c.alias(n) for n, c in names.items()), F.sha2("kept_", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept_").cast("string")).alias("kept_text"))
