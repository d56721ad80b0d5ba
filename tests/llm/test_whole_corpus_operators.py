"""Exact copies, manifest and lexical search against brute force on small rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from bakeline.llm import chat, exact_copies, manifest, packing, search, toxicity
from tests.compare import assert_same

DOCS = "doc_id long, text string, source string, lang string, tree string"


def rows() -> list[tuple]:
    """Made-up documents: crowds of copies, nulls, a long text and odd marks."""
    draw = random.Random(6)
    words = ["a", "B", "the", "É1", "x-y", "42", "ß", "中文", "end.", "The"]
    out = [(i, " ".join(draw.choices(words, k=draw.randint(0, 12))), f"s{i % 3}", None, "t") for i in range(150)]
    out += [(i, "one crowd of copies", "s0", "en", None) for i in range(150, 260)]
    return out + [(260, None, None, None, None), (261, "", None, None, None), (262, "the b " * 200_000, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).repartition(6)


def in_duckdb(docs, **tables):
    con = duckdb.connect()
    for name, table in {"documents": docs, **tables}.items():
        con.register(name, table.toArrow())
    return con


def test_exact_groups(docs):
    assert_same(exact_copies.exact_groups(docs, largest=True), in_duckdb(docs), exact_copies.EXACT_DUPLICATES_SQL)


def test_exact_groups_keep_one_row_whatever_the_ids(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (3, None), (2, "")], "doc_id long, text string")
    got = exact_copies.exact_groups(table).where("kept").collect()
    assert sorted((r.doc_id or 0, r.group_size) for r in got) == [(0, 2), (1, 3), (2, 2)]


def test_search(spark, docs):
    asked = spark.createDataFrame([(1, "The b, 中文!"), (2, None), (3, "x É1 É1"), (4, "nowhere"), (4, "nowhere"), (5, "--")], "item_id long, text string")
    found = search.ranked_search(docs, asked)
    assert_same(found, in_duckdb(docs, benchmark=asked), search.SEARCH_BENCHMARK_SQL)
    assert found.count() > 60


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(level: list[str]) -> str:
    while len(level) > 1:
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0]


def test_manifest(spark):
    sizes = {None: 1, "a": 2, "b": 17, "z": 16, "é": 300}
    table = [(i, s, digest(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(table)
    subroots = {s: climb([digest(f"{s}{i}") for i in range(n)]) for s, n in sizes.items()}
    # Made-up damage: every seventh row arrives with another digest.
    leaves = spark.createDataFrame([(*r, digest("x") if r[0] % 7 == 3 else r[2]) for r in table], "doc_id long, source string, leaf string, received string")
    got = manifest.verified_manifest(leaves).collect()
    assert len(got) == len(table)
    root = climb([subroots[s] for s in sizes])
    of = {leaf: s for _, s, leaf in table}
    assert all(r.root == root and r.subroot == subroots[of[r.leaf]] and r.verified == (r.doc_id % 7 != 3) for r in got)


def test_row_digest_tells_values_apart(spark):
    table = spark.createDataFrame([(1, "é", None), (1, None, "é"), (None, "1:é", ""), (None, "-", "-")], "a long, b string, c string")
    got = [r[0] for r in table.select(manifest.row_digest(*map(table.__getitem__, "abc"))).collect()]
    assert got == [digest("1:1", "2:é", "-"), digest("1:1", "-", "2:é"), digest("-", "4:1:é", "0:"), digest("-", "1:-", "1:-")]


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], DOCS)
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    leaves = spark.createDataFrame([], "doc_id long, source string, leaf string, received string")
    results = [exact_copies.exact_groups(none), search.ranked_search(none, asked), search.ranked_search(docs, asked.limit(0)), manifest.verified_manifest(leaves)]
    assert [r.count() for r in results] == [0] * 4


def test_packed_ids_decode_to_the_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {i: " ".join(random.Random(i).choices(["école", "Word,", "3.5", "end."], k=i)) for i in range(60)}
    got = packing.packed_ids(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, 64).collect()
    found: dict[int, list] = {}
    for _, pieces in itertools.groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        sequence = []
        for r in pieces:
            assert r.offset == len(sequence) and len(r.ids) == r.length
            sequence += r.ids
            found.setdefault(r.doc_id, []).append((r.piece, sequence[r.offset :]))
        assert len(sequence) <= 64
    for i, text in texts.items():
        ids = [x for _, piece in sorted(found[i]) for x in piece]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_control_strings_split_between_parts_read_back(spark):
    # Made-up parts that form control strings only when joined.
    parts = [("text", "a [/IN", None, None), ("text", "ST] b <", None, None), ("image", None, "a.png", 1.0), ("text", "/s>", None, None)]
    table = spark.createDataFrame([(1, 0, "user", parts)], "conv_id long, turn long, role string, parts array<struct<kind:string,text:string,ref:string,units:double>>")
    got = chat.format_chats(table).select(chat.read_turns(chat.F.col("formatted")).alias("turns")).first().turns
    assert [tuple(t) for t in got] == [("user", "a [/INST] b <[IMAGE]/s>")]


def test_marginals_equal_enumeration():
    field = toxicity.Field(np.zeros(1), np.zeros(1), stay_clean=0.7, stay_toxic=-0.4)
    margin = np.array([0.3, -1.2, 0.8, 2.0, -0.5, 0.1], np.float32)
    rows = np.array([0, 4, 4, 6])
    single, both, neither = np.zeros(6), [], []
    for a, b in zip(rows[:-1], rows[1:]):
        paths = list(itertools.product((0, 1), repeat=int(b - a)))
        weight = np.array([np.exp(np.dot(y, margin[a:b]) + sum((0.7, -0.4)[u] for u, v in zip(y, y[1:]) if u == v)) for y in paths])
        weight /= weight.sum()
        states = np.array(paths).reshape(len(paths), -1)
        single[a:b] = weight @ states
        both += [weight @ (states[:, i] * states[:, i + 1]) for i in range(b - a - 1)]
        neither += [weight @ ((1 - states[:, i]) * (1 - states[:, i + 1])) for i in range(b - a - 1)]
    assert np.allclose(field.marginals(margin, rows), single)
    assert all(np.allclose(x, y) for x, y in zip(field.staying(margin, rows), (both, neither)))
