"""Packing tokenized documents into training sequences by vector best-fit."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bakeline.llm.shared import documents, pinned

#: Pieces that one task packs together, and words a worker remembers.
GROUP, REMEMBERED = 30_000, 1_000_000
PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"


#: Lead bytes of all characters beyond Latin-1.
_BEYOND = bytes(range(0xC4, 0x100))


def _latin(text: bytes) -> bool:
    """Whether a UTF-8 text holds characters up to U+00FF only."""
    return len(text.translate(None, _BEYOND)) == len(text)


def token_bytes(tokenizer: Tokenizer, texts: list[bytes], known: dict[bytes, bytes]) -> Iterator[bytes]:
    """Ids of each UTF-8 text as little-endian unsigned 32-bit numbers.

    The tokenizer must lower-case, drop white space and never join across it.
    So texts are split, and ``known`` keeps each word's ids: only new words are
    encoded. Texts of Latin-1 characters are lower-cased first (unless a
    special token's mark would change), and their words of letters are encoded
    only once, with or without a comma or full stop: none of these characters
    combines with another. Other words are encoded as they stand."""

    def words_of(text: bytes) -> list[bytes]:
        if b"<|" in text:
            return text.split()
        if text.isascii():
            return text.lower().split()
        if _latin(text):
            return text.decode().lower().encode().split()
        return [word.lower() if word.isascii() else word for word in text.split()]

    split = list(map(words_of, texts))
    met = set().union(*split).difference(known)
    closed = {word for word in met if word[-1] in b".," and (word[:-1].isalpha() or _latin(word) and word[:-1].decode().isalpha())}
    new = list((met - closed | {word[:-1] for word in closed} | {b".", b","}).difference(known))
    for word, found in zip(new, tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
        known[word] = array("I", found.ids).tobytes()
    for word in closed:
        known[word] = known[word[:-1]] + known[word[-1:]]
    for words in split:
        yield b"".join(map(known.__getitem__, words))


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Tokenize each text, close it with ``end_id`` and cut it to capacity.

    Returns doc_id, piece (from 0), start, length and the CRC-32 of the ids,
    and the ids themselves if asked. A null or empty text is one piece holding
    the end only."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        known: dict[str, bytes] = {}
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows: list[tuple] = []
                texts = [(text or "").encode() for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), token_bytes(tokenizer, texts, known)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + capacity)]
                        rows.append((doc_id, piece, start, len(own) // 4, zlib.crc32(own), *([np.frombuffer(own, np.int32)] if with_ids else [])))
                if len(known) > REMEMBERED:
                    known.clear()
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, f"doc_id bigint, {PIECE}{', ids array<int>' if with_ids else ''}")


def best_fit(length: np.ndarray, capacity: int, documents_most: int, cost_most: float) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece under all three capacities.

    A piece needs its tokens, one document and the square of its length in
    attention cost. Longest first, it goes to the open bin whose residual
    capacities, as shares of the whole, have the largest dot product with the
    piece's needs weighted by scarcity, subtracted from their norm: the bin
    that it fills best. It opens a new bin only if it fits none, so a piece
    that is over a limit by itself stands alone."""
    limit = np.array([capacity, documents_most, cost_most], float)
    needs = np.stack([length, np.ones(len(length)), length.astype(float) ** 2], 1) / limit
    weight = needs.sum(0) / max(needs.sum(), 1e-12)
    order = np.argsort(-length, kind="stable")
    bins, offsets = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    left = np.zeros((3, 1024))
    name = np.zeros(1024, np.int64)
    used = made = 0
    smallest = needs.min(0) - 1e-12
    for at in order:
        need = needs[at]
        room = left[:, :used]
        fits = np.flatnonzero((room[0] >= need[0] - 1e-12) & (room[1] >= need[1] - 1e-12) & (room[2] >= need[2] - 1e-12))
        if len(fits):
            after = room[:, fits] - need[:, None]
            slot = fits[np.argmin(weight @ after**2)]
        else:
            if used == left.shape[1]:
                left, name = np.concatenate([left, np.zeros_like(left)], 1), np.concatenate([name, np.zeros_like(name)])
            slot = used
            left[:, slot], name[slot] = 1.0, made
            used, made = used + 1, made + 1
        bins[at], offsets[at] = name[slot], round((1 - left[0, slot]) * capacity)
        left[:, slot] -= need
        if (left[:, slot] < smallest).any():  # full: the last open bin takes its slot
            used -= 1
            left[:, slot], name[slot] = left[:, used], name[used]
    return bins, offsets


def pack(found: DataFrame, capacity: int = 4096, documents_most: int | None = None, cost_most: float | None = None) -> DataFrame:
    """Add sequence_id and offset to a table of pieces.

    ``documents_most`` and ``cost_most`` bound a sequence's pieces and the sum
    of their squared lengths; by default neither binds before the tokens do.
    Pieces are dealt at random to groups of about ``GROUP``, each packed by
    one task; every group leaves one or a few sequences unfilled."""
    most = (documents_most or capacity, cost_most or float(capacity) ** 2)
    found = pinned(found)
    groups = max(1, round(found.count() / GROUP))
    columns = found.columns

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([c for c in ("doc_id", "piece", "ids_crc32") if c in part])
        number = part["group_"].iloc[0]
        bins, offsets = best_fit(part["length"].to_numpy(), capacity, *most)
        return part[columns].assign(sequence_id=bins * groups + number, offset=offsets)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    group = F.pmod(F.xxhash64(*columns, F.lit(5)), F.lit(groups))
    return found.withColumn("group_", group).groupBy("group_").applyInPandas(packed, f"{kinds}, sequence_id bigint, offset bigint")


def packed_ids(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Pack ``docs`` and return each piece with its place and its token ids.

    The pieces of a sequence, joined by offset, are what a model trains on."""
    found = pinned(pieces(docs, tokenizer_file, capacity, with_ids=True).withColumn("row_", F.monotonically_increasing_id()))
    return pack(found.drop("ids"), capacity).join(found.select("row_", "ids"), "row_").drop("row_")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack(pieces(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
