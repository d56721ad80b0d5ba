"""Toxic spans tagged by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.llm.quality import labelled_sample
from bakeline.llm.shared import blocks, crc_fold, documents, utf8, word_hashes

BITS = 18
PREFIXES = (3, 4, 5, 7)
#: Bytes of text whose tokens are held in memory together.
GROUP = 1 << 24
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def tokens(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of each token, and the rows' offsets among tokens.

    A token is a run of ASCII letters and digits and non-ASCII characters."""
    inside = _IN_WORD[raw]
    edge = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(raw))]
    cut = np.unique(cut[inside[cut] & inside[cut - 1]])  # rows that meet inside a run
    if len(cut):
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    return start, end, np.searchsorted(start, offsets)


def features(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[np.ndarray]:
    """Hashed features of every token: the lower-cased word and its prefixes."""
    low = np.zeros(len(raw) + 8, np.uint64)
    low[: len(raw)] = _LOWER[raw]
    size = end - start
    head = np.zeros(len(start), np.uint64)
    for i in range(max(PREFIXES)):
        byte = low[start + i]
        byte[size <= i] = 0
        head |= byte << np.uint64(8 * i)
        if i + 1 in PREFIXES:
            yield _bucket(head + np.uint64(i))
    yield _bucket(word_hashes(_LOWER[raw], start, size))


def _bucket(value: np.ndarray) -> np.ndarray:
    value = value * _MIX
    value ^= value >> np.uint64(31)
    return ((value * _MIX) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class Field:
    """A two-state chain: margins of toxic over clean per feature of a token
    and of its neighbours, a bias, and the weights of staying in each state."""

    own: np.ndarray
    near: np.ndarray
    bias: float = -3.0
    stay_clean: float = 0.0
    stay_toxic: float = 0.0

    def emissions(self, found: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
        """Each token's margin, from itself and its neighbours in the row."""
        own, near = (sum(table[x] for x in found) for table in (self.own, self.near))
        out = own + np.float32(self.bias)
        inner = np.ones(len(out), bool)
        inner[rows[:-1][rows[:-1] < rows[1:]]] = False  # a row's first token has none before it
        after = np.flatnonzero(inner)
        out[after] += near[after - 1]
        out[after - 1] += near[after]
        return out

    def marginals(self, emission: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Probability of the toxic state at each token."""
        ahead, back, _ = self.passes(emission, rows)
        ahead *= back
        return ahead / (1 + ahead)

    def staying(self, emission: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that a token and the one before it in its row are both
        toxic, and that both are clean, for each such pair."""
        ahead, back, odds = self.passes(emission, rows)
        inner = np.ones(len(odds), bool)
        inner[rows[:-1][rows[:-1] < rows[1:]]] = False
        at = np.flatnonzero(inner)
        before, after = ahead[at - 1], odds[at] * back[at]
        toxic, clean = np.exp(self.stay_toxic) * before * after, np.exp(self.stay_clean)
        total = toxic + clean + before + after
        return toxic / total, clean / total

    def passes(self, emission: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The forward and backward pass, and each token's own odds.

        Carries the odds of toxic to clean, for all rows at once: the rows
        stand longest first, and those that have ended drop out."""
        a, d = np.exp(self.stay_clean), np.exp(self.stay_toxic)
        odds = np.exp(np.clip(emission, -30, 30)).astype(np.float64)
        length = np.diff(rows)
        order = np.argsort(-length, kind="stable")
        first, length = rows[:-1][order], length[order]
        alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        ahead, back = odds.copy(), np.ones_like(odds)
        for t in range(1, len(alive)):
            at = first[: alive[t]] + t
            r = ahead[at - 1]
            ahead[at] *= (1 + d * r) / (a + r)
        for t in range(len(alive) - 1, 0, -1):
            at = first[: alive[t]] + t
            r = back[at] * odds[at]
            back[at - 1] = (1 + d * r) / (a + r)
        return ahead, back, odds


def token_labels(found: list[np.ndarray], rows: np.ndarray, toxic: np.ndarray, least: float = 0.8) -> np.ndarray:
    """Label the tokens that make labelled documents toxic.

    Counts the different pairs of neighbours that each word or prefix has in
    toxic and in other documents, so that copies of a text count once. In
    toxic documents, a token is labelled 1 if toxic ones hold ``least`` of its
    pairs, and too many to be chance: the binomial log-likelihood ratio must
    pass that of the best among as many features as there are."""
    bad = np.repeat(toxic == 1, np.diff(rows))
    word = found[-1].astype(np.uint64)
    beside = _bucket(np.concatenate([[0], word[:-1]]).astype(np.uint64) * np.uint64(1 << BITS) + np.concatenate([word[1:], [0]]).astype(np.uint64))
    marked = np.zeros(len(bad), bool)
    for column in found:
        key = np.unique((column.astype(np.int64) << (BITS + 1)) + beside.astype(np.int64) * 2 + bad)
        feature, in_bad = key >> (BITS + 1), (key & 1) == 1
        hit, miss = (np.bincount(feature[x], minlength=1 << BITS) for x in (in_bad, ~in_bad))
        rate = np.clip(hit.sum() / max(1, len(key)), 1e-3, 1 - 1e-3)
        share = hit / np.maximum(hit + miss, 1)
        gain = hit * np.log(np.maximum(share, 1e-9) / rate) + miss * np.log(np.maximum(1 - share, 1e-9) / (1 - rate))
        marked |= ((share >= least) & (gain >= np.log(max(2, np.count_nonzero(hit + miss)))))[column]
    return (marked & bad).astype(np.float64)


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 30, rate: float = 0.5) -> Field:
    """Fit the field to token labels by gradient ascent on their likelihood.

    The gradient is the labels' feature counts less those that the current
    marginals expect; each weight's step shrinks with its past gradients."""
    raw, offsets = utf8(texts)
    start, end, rows = tokens(raw, offsets)
    found = list(features(raw, start, end))
    label = token_labels(found, rows, toxic)
    field = Field(np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32))
    past = [np.full(1 << BITS, 1e-6), np.full(1 << BITS, 1e-6)]
    inner = np.ones(len(label), bool)
    inner[rows[:-1][rows[:-1] < rows[1:]]] = False
    after = np.flatnonzero(inner)
    both = [(label[after - 1] * label[after]).sum(), ((1 - label[after - 1]) * (1 - label[after])).sum()]
    for _ in range(epochs):
        emission = field.emissions(found, rows)
        error = label - field.marginals(emission, rows)
        expected = [part.sum() for part in field.staying(emission, rows)]
        beside = np.zeros_like(error)
        beside[after - 1] += error[after]
        beside[after] += error[after - 1]
        for table, seen, pull in ((field.own, past[0], error), (field.near, past[1], beside)):
            slope = sum(np.bincount(x, pull, 1 << BITS) for x in found)
            seen += slope**2
            table += (rate * slope / np.sqrt(seen)).astype(np.float32)
        scale = rate / max(1, len(after))
        field.stay_toxic += scale * (both[0] - expected[0])
        field.stay_clean += scale * (both[1] - expected[1])
        field.bias += rate * error.mean()
    return field


SPANS = "array<struct<start:bigint,length:bigint,score:double>>"


def tag(field: Field, texts: pa.ChunkedArray, cut: float = 0.5) -> tuple[np.ndarray, list[list[dict]]]:
    """Score of each text and its toxic spans, in characters from 0.

    A span joins neighbouring tokens with a marginal of ``cut`` or more. The
    score is the largest marginal; a text without tokens scores 0."""
    raw, offsets = utf8(texts)
    score, spans = np.zeros(len(offsets) - 1), [[] for _ in range(len(offsets) - 1)]
    for a, b in blocks(offsets, GROUP):
        part, at = raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        pieces, sizes = [], [np.zeros(1, np.int64)]
        where: list[tuple[np.ndarray, np.ndarray]] = []
        for c, e in blocks(at, 1 << 19):
            start, end, rows = tokens(part[at[c] : at[e]], at[c : e + 1] - at[c])
            pieces.append(field.emissions(list(features(part[at[c] : at[e]], start, end)), rows))
            sizes.append(np.diff(rows))
            where.append((start + at[c], end + at[c]))
        if not pieces:
            continue
        rows = np.cumsum(np.concatenate(sizes))
        p = field.marginals(np.concatenate(pieces), rows)
        full = np.flatnonzero(np.diff(rows))
        if len(full):
            score[a + full] = np.maximum.reduceat(p, rows[full])
        start, end = (np.concatenate([w[i] for w in where]) for i in (0, 1))
        for row in np.flatnonzero(score[a:b] >= cut):
            hit = rows[row] + np.flatnonzero(p[rows[row] : rows[row + 1]] >= cut)
            runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
            chars = np.cumsum((part[at[row] : at[row + 1]] & 0xC0) != 0x80)
            for run in runs:
                first, last = int(chars[start[run[0]] - at[row]]) - 1, int(chars[end[run[-1]] - at[row] - 1])
                spans[a + row].append({"start": first, "length": last - first, "score": float(p[run].max())})
    return score, spans


def with_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """Add ``toxic_score`` and ``toxic_spans`` for each row's whole text, in
    place of columns of these names. Other columns stay."""
    docs = docs.drop("toxic_score", "toxic_spans")

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            score, spans = tag(field, batch.column(place))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array(spans, kind)], names=[*batch.schema.names, "toxic_score", "toxic_spans"]
            )

    place = docs.columns.index("text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(tagged, f"{kinds}, toxic_score double, toxic_spans {SPANS}")


def toxicity_field(docs: DataFrame, labels: DataFrame, rows: int = 6000, longest: int = 16384) -> Field:
    """Fit the field on at most ``rows`` labelled documents of at most
    ``longest`` bytes each. Without toxic ones, nothing is found toxic."""
    texts, toxic = labelled_sample(docs, labels, "toxic", rows, longest)
    if not len(toxic):
        return Field(np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32))
    return train(texts, toxic)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a quarter of them held out.

    Null and empty texts score 0; repeated rows score alike."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    fold = crc_fold(F.col("doc_id"), 4)
    field = toxicity_field(docs.where(fold != 2), labels.where(fold != 2))
    score = F.col("toxic_score")
    return with_toxicity(docs, field).select(
        "doc_id", (fold == 2).alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"),
        F.col("toxic_spans").alias("spans"),
    )
