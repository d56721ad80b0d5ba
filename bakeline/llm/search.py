"""Ranked lexical search of a corpus for a set of query texts.

One scan finds the terms of all queries in every document with an
Aho-Corasick automaton; no index of the documents is built."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bakeline.llm.shared import blocks, documents, pinned, utf8

#: Bytes of query text that one automaton serves, and cells of a score table.
QUERY_BYTES, CELLS = 1 << 23, 1 << 22
#: Stands for a missing doc_id while documents are ranked: it comes last.
_NO_ID = (1 << 63) - 1

# A term is a run of ASCII letters and digits and non-ASCII characters. This
# lower-cases A-Z and puts a space for every other byte, to bound the terms.
_SHOWN = np.arange(256, dtype=np.uint8)
_SHOWN[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]


def terms(text: str | None) -> list[str]:
    """The terms of a text in order, as the automaton reads them: one
    character stands for one byte of UTF-8."""
    return (text or "").encode().translate(_SHOWN.tobytes()).decode("latin-1").split(" ")


def automaton(words: list[str]) -> ahocorasick.Automaton:
    """Finds whole terms: each is guarded by a space on either side, which
    neighbouring matches share. A match gives the term's number."""
    found = ahocorasick.Automaton()
    for number, word in enumerate(words):
        found.add_word(f" {word} ", number)
    found.make_automaton()
    return found


def term_counts(finder: ahocorasick.Automaton, known: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and the known ones with their counts.

    The known ones come as offsets per text, term numbers and counts."""
    raw, at = utf8(texts)
    rows = len(at) - 1
    spaced = np.concatenate([[32], np.insert(_SHOWN[raw], at[1:], 32)]).astype(np.uint8)
    start = at + np.arange(1, rows + 2)  # each text's first byte in ``spaced``
    begins = np.concatenate([[0], np.cumsum((spaced[1:] != 32) & (spaced[:-1] == 32))])
    n_terms = np.diff(begins[start - 1])
    pairs = np.fromiter(chain.from_iterable(finder.iter(spaced.tobytes().decode("latin-1"))) if known else (), np.int64)
    row = np.searchsorted(start, pairs[::2], "right") - 1
    key, count = np.unique(row * max(known, 1) + pairs[1::2], return_counts=True)
    return n_terms, np.searchsorted(key, np.arange(rows + 1) * max(known, 1)), key % max(known, 1), count


def _counted(docs: DataFrame, words: list[str]) -> DataFrame:
    """doc_id, n_terms, and the terms and counts of ``words`` in each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = automaton(words)
        for batch in batches:
            _, at = utf8(batch.column(1))
            for a, b in blocks(at, 1 << 20):
                part = batch.slice(a, b - a)
                n_terms, offsets, term, count = term_counts(finder, len(words), part.column(1))
                lists = [pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(x.astype(np.int32))) for x in (term, count)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_terms, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    return named.mapInArrow(scan, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>")


def _best(counted: DataFrame, weights: np.ndarray, items: list[np.ndarray], n_docs: int, n_terms: int, top: int) -> DataFrame:
    """The ``top`` documents of each item in each task: item, doc_id, score."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        least = np.ones(len(items), np.int64)
        for batch in batches:
            step = max(1, CELLS // max(1, len(weights)))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                doc, size = part.column(0).to_numpy(), part.column(1).to_numpy()
                lists = part.column(2)
                row = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                term, count = lists.flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64)
                length = 50 + 50 * size * n_docs // n_terms
                gain = np.zeros((len(weights), part.num_rows), np.int64)
                gain[term, row] = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[row]))
                for number, own in enumerate(items):
                    score = gain[own].sum(0)
                    hit = np.flatnonzero(score >= least[number])
                    if len(hit):
                        docs, scores = np.concatenate([best[number][0], doc[hit]]), np.concatenate([best[number][1], score[hit]])
                        order = np.lexsort((docs, -scores))[:top]
                        best[number] = docs[order], scores[order]
                        if len(order) == top:
                            least[number] = scores[order[-1]]
        item = np.repeat(np.arange(len(items)), [len(docs) for docs, _ in best])
        columns = [item, *(np.concatenate([b[i] for b in best]) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "doc_id", "score"])

    return counted.mapInArrow(rank, "item bigint, doc_id bigint, score bigint")


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each query text, best first.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns
    are ignored, and equal query rows count once. Returns item_id, rank,
    doc_id and score. A score sums, over the query's terms, the term's rarity
    times its count in the document, which saturates and weighs less in longer
    documents. Only scores above 0 are listed; ties go to the smaller doc_id,
    a missing one last. Null texts have no terms. An empty side gives no rows.

    Queries go in blocks of bounded size, each with its own scan.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // QUERY_BYTES) or 1
    found = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for part in range(parts):
        asked = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        words = sorted({term for row in asked for term in terms(row.text)} - {""})
        number = {word: at for at, word in enumerate(words)}
        items = [np.array(sorted({number[t] for t in terms(row.text) if t}), np.int64) for row in asked]
        counted = pinned(_counted(docs, words))
        n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        if not n_docs or not words:
            continue
        held = np.zeros(len(words), np.int64)
        for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
        best = _best(counted, weights, items, n_docs, n_terms, top).withColumn("part", F.spark_partition_id() % 256)
        for keys in (["item", "part"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(at, row.item_id) for at, row in enumerate(asked)], "item bigint, item_id bigint")
        doc_id = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))
        found = found.union(best.join(F.broadcast(names), "item").select("item_id", "rank", doc_id.alias("doc_id"), "score"))
    return found


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item, to find leaked ones."""
    return ranked_search(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


#: What ``search_benchmark`` returns.
SEARCH_BENCHMARK_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL
), corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM sizes
), rarity AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // total))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN rarity USING (term) JOIN sizes USING (doc_id), corpus GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""
