"""Document quality by supervised hashed word and character n-gram vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.llm.shared import blocks, crc_fold, documents, few_rows, sums_by_row, utf8, word_hashes

#: log2 of the number of vectors that all features share.
BITS = 17
CHARACTERS = (3, 5)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _bucket(value: np.ndarray) -> np.ndarray:
    value = value * _MIX
    value ^= value >> np.uint64(29)
    value *= _MIX
    return (value >> np.uint64(64 - BITS)).astype(np.int64)


def features(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each kind of feature, with the rows' offsets among them.

    The kinds are character n-grams (by byte, spaces included), words, and
    pairs of neighbouring words. A pair is known by the difference of its
    words, so that all repeated words share one bucket. Nothing crosses from one row into the next."""
    size = len(raw)
    wide = np.zeros(size + 8, np.uint64)
    wide[:size] = raw
    gram = wide[:size].copy()
    starts, ends = offsets[:-1], offsets[1:]
    for n in range(2, max(CHARACTERS) + 1):
        gram |= wide[n - 1 : n - 1 + size] << np.uint64(8 * (n - 1))
        if n in CHARACTERS:
            full = np.ones(size, bool)
            tails = ends[:, None] - np.arange(1, n)
            full[tails[tails >= starts[:, None]]] = False
            yield _bucket(gram + np.uint64(n))[full], np.concatenate([[0], np.cumsum(np.maximum(ends - starts - n + 1, 0))])
    inside = ~_SPACE[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = starts[starts < ends]
    first[begins] = inside[begins]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    at, to = np.flatnonzero(first), np.flatnonzero(last)
    word = word_hashes(raw, at, to - at + 1)
    rows = np.searchsorted(at, offsets)
    yield _bucket(word), rows
    pair = np.zeros(len(word), np.uint64)
    pair[1:] = word[1:] - word[:-1]
    paired = np.ones(len(word), bool)
    paired[rows[:-1][rows[:-1] < rows[1:]]] = False
    yield _bucket(pair + np.uint64(99))[paired], np.concatenate([[0], np.cumsum(np.maximum(np.diff(rows) - 1, 0))])


def train(texts: pa.Array, labels: np.ndarray, dim: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax output by stochastic gradient descent.

    Returns the output's margin for label 1 per vector and its bias: a
    document's margin is the mean over its features, as the output is linear.
    """
    raw, offsets = utf8(texts)
    bags = []
    for row in range(len(labels)):
        part = raw[offsets[row] : offsets[row + 1]]
        found = np.concatenate([x for x, _ in features(part, np.array([0, len(part)]))])
        ids, counts = np.unique(found, return_counts=True)
        bags.append((ids.astype(np.int32), (counts / max(1, len(found))).astype(np.float32)))
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    output, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    target = np.eye(2, dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for row in draw.permutation(len(bags)):
            ids, share = bags[row]
            hidden = share @ vectors[ids]
            margin = output @ hidden + bias
            odds = np.exp(margin - margin.max())
            error = target[labels[row]] - odds / odds.sum()
            pull = error @ output
            output += step * np.outer(error, hidden)
            bias += step * 0.1 * error
            vectors[ids] += step * len(ids) ** 0.5 * share[:, None] * pull
    return (vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0])


def scorer(margins: np.ndarray, bias: float) -> Callable[[pa.ChunkedArray], np.ndarray]:
    """Score texts with a fitted model: probability of label 1 for each."""

    def score(texts: pa.ChunkedArray) -> np.ndarray:
        raw, offsets = utf8(texts)
        out = np.full(len(offsets) - 1, bias)
        for a, b in blocks(offsets, 1 << 19):
            total, number = np.zeros(b - a), np.zeros(b - a)
            for found, at in features(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]):
                total += sums_by_row(margins[found], at)
                number += np.diff(at)
            out[a:b] += total / np.maximum(number, 1)
        return 1 / (1 + np.exp(-out))

    return score


def with_scores(docs: DataFrame, score: Callable[[pa.ChunkedArray], np.ndarray], name: str) -> DataFrame:
    """Add column ``name`` with the score of each row's whole text, in place of
    any column of that name. Other columns stay."""
    docs = docs.drop(name)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            column = pa.array(score(batch.column(place)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    place = docs.columns.index("text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scored, f"{kinds}, `{name}` double")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, longest: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of a bounded sample for fitting a model.

    Takes the ``rows`` labelled documents that hash lowest, among those of at
    most ``longest`` bytes, so the sample is the same in every run. They are
    chosen by doc_id and length; only their texts are then fetched."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label_"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    short = docs.where(F.octet_length("text") <= longest)
    chosen = short.select("doc_id").distinct().join(known, "doc_id").orderBy(*order).limit(rows)
    found = short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(*order, "text").limit(rows)
    sample = found.select("text", F.col("label_").cast("long")).toArrow()
    return sample.column(0).combine_chunks(), sample.column(1).to_numpy()


def quality_scorer(docs: DataFrame, labels: DataFrame, rows: int = 4000, longest: int = 16384) -> Callable[[pa.ChunkedArray], np.ndarray]:
    """Fit the classifier on the labelled documents of ``docs``.

    ``rows`` and ``longest`` bound the sample (see ``labelled_sample``).
    Without both labels in it, every text gets the share of label 1, or one
    half if there are no labels at all."""
    texts, known = labelled_sample(docs, labels, "quality", rows, longest)
    if len(np.unique(known)) < 2:
        share = float(np.clip(known.mean() if len(known) else 0.5, 1e-3, 1 - 1e-3))
        return scorer(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    return scorer(*train(texts, known))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a fifth of them held out.

    Null and empty texts get the model's bias; repeated rows score alike."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    score = quality_scorer(docs.where(crc_fold(F.col("doc_id"), 5) != 0), labels.where(crc_fold(F.col("doc_id"), 5) != 0))
    held = (crc_fold(F.col("doc_id"), 5) == 0).alias("held_out")
    return with_scores(docs, score, "score").select("doc_id", held, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
