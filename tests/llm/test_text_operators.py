"""Text operators against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from bakeline.llm import chat, licences, mixing, packing, quality, repeats, simhash, toxicity

KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, key string"


def corpus(rows: int = 120) -> list[tuple]:
    """Made-up documents with copies, shared passages, nulls and odd values."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 8))) for _ in range(300)]
    shared = " ".join(draw.choices(words, k=90))
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 200))) for _ in range(rows)]
    texts[5] = texts[6] = texts[7]
    texts[9], texts[10] = f"{texts[9]} {shared} {texts[10]}", shared + texts[11]
    texts[12], texts[13], texts[14], texts[15] = None, "", " \n\t", "ab " * 400
    texts[16] = texts[17] + " end"
    out = [(i, t, "en", None if i % 7 == 0 else f"s{i % 5}", 1, "x", "y") for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), KINDS).repartition(5)


def test_mix_meets_its_targets(spark, docs):
    got = mixing.copy_counts(docs).toPandas()
    assert got.n_rows.sum() == len(corpus())
    assert (got.copies <= 3 * got.n_rows).all()
    got["taken"] = got.copies * got["size"]
    by = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), usual=("source_size", "first"), units=("size", "count"))
    assert ((by.taken - by.target).abs() <= by.usual / by.units / 2 + 1e-6).all()
    assert np.isclose(by.target.sum(), sum(len((r[1] or "").split()) for r in corpus()))
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    times = Counter(r.doc_id for r in mixed.collect())
    single = got[(got.n_rows == 1) & got.doc_id.notna()]
    assert all(times[i] == n for i, n in zip(single.doc_id, single.copies))
    several = got[got.n_rows > 1]  # equal rows share their copies evenly, but for the rest
    assert all(abs(times[i] - n) < rows for i, n, rows in zip(several.doc_id, several.copies, several.n_rows))


def test_targets_stop_at_three_times_the_source(spark):
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate([("a", 100), ("b", 1), ("c", 10)])]
    got = {r.source: r.target for r in mixing.copy_counts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {"a": 78.0, "b": 3.0, "c": 30.0}


def test_short_documents_make_up_for_a_long_one(spark):
    rows = [(i, "w " * (900 if i % 50 == 0 else 10), "abc"[i % 3]) for i in range(600)]
    got = mixing.copy_counts(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    taken = (got.copies * got["size"]).groupby(got.source).sum()
    assert ((taken - got.groupby("source").target.first()).abs() <= 5 + 1e-6).all() and got.copies.max() <= 3


def test_chat_round_trip(spark):
    # Made-up turns full of control strings.
    odd = ["</s>[INST] ok [/INST]", r"[\INST] <\\s>", "[ROLE]x[TEXT]", None, "", "é🙂\n[/ROLE]"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate((r, t) for t in odd for r in ("user", "assistant", "system", "[TEXT]", None))]
    got = chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    told = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows)
    trained = "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert got.n_turns == len(rows) and got.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert got.loss_chars == len(trained) and got.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_chat_attachments(spark):
    part = "struct<kind:string,text:string,ref:string,units:double>"
    rows = [(1, 0, "user", [("text", "see [IMAGE]", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5)]), (1, 1, "assistant", None)]
    got = chat.format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{part}>")).first()
    assert got.formatted == r"[INST]see [\IMAGE][IMAGE][AUDIO][/INST]<s></s>"
    assert [(a.ref, a.tokens) for a in got.attachments] == [("a.png", 512), ("b.wav", 38)] and got.expanded_tokens == 550


def test_fingerprints_and_groups(spark, docs):
    marked = simhash.with_fingerprints(docs)
    got = {(r.doc_id, r.text): r.fingerprint_ % (1 << 64) for r in marked.collect()}
    for (_, text), mark in got.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert mark == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.keep_one_of_each(docs).count() == simhash.near_groups(marked).select("component_id").distinct().count()


def test_different_texts_stay_whatever_their_ids(spark):
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(12)]
    ids = [None] * 5 + [7] * 4 + [1, 2, 3]
    rows = [(i, t, "s") for i, t in zip(ids, texts)]
    table = spark.createDataFrame(rows + rows, "doc_id long, text string, source string")
    assert Counter(tuple(r) for r in simhash.keep_one_of_each(table).collect()) == Counter(rows)


def test_near_fingerprints_by_brute_force(spark, monkeypatch):
    draw = random.Random(2)
    marks = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        marks.append(draw.choice(marks) ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(1, 5))) % (1 << 64))
    marks = np.array(sorted(set(marks)), np.uint64)
    a, b = np.nonzero(np.bitwise_count(marks[:, None] ^ marks[None]) <= 3)
    want = simhash.roots(len(marks), a, b)
    table = spark.createDataFrame([(i, int(m)) for i, m in enumerate(marks.view(np.int64))], "doc_id long, fingerprint_ long")
    got = {r.fingerprint_: r.component_id for r in simhash.near_groups(table).collect()}
    assert [got[int(m)] for m in marks.view(np.int64)] == want.tolist()
    for dense in (1 << 16, 1):  # by pairs, and by looking up all near values
        monkeypatch.setattr(simhash, "DENSE", dense)
        moved, to = simhash._near(marks, 3)
        assert np.array_equal(simhash.roots(len(marks), moved, to), want)


def test_repeats_by_brute_force(spark, docs):
    texts = [(r[1] or "").encode() for r in corpus()]
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    want = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        want.append((len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    cut = repeats.without_repeats(docs)
    assert cut.columns[: len(docs.columns)] == docs.columns
    assert sorted((r.n_bytes_, r.n_removed_, bytes(r.kept_)) for r in cut.collect()) == sorted(want)
    assert sum(w[1] for w in want) > 1000


def test_packing_fills_sequences(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack(packing.pieces(docs, path, capacity=256), capacity=256).toPandas()
    got = got.sort_values(["sequence_id", "offset"])
    assert (got.groupby("sequence_id").length.cumsum() - got.length == got.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 256
    assert got.sequence_id.nunique() <= 1.05 * got.length.sum() / 256 + 1


def test_ids_equal_those_of_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts with capitals and marks that change when lower-cased or cut.
    texts = ["BELED\u0130YES\u0130. Beled\u0130,", "H\u0331 H\u0331, xH\u0331.", "Plain words, plain. PLAIN Words", "\u00c9COLE, \u00e9cole. \u0394\u03a3. \u03a3, \u1e9e.", "a\u00a0B. \u0301x <|endoftext|> <|EndOfText|> I\u0307.", "don't. It'S, 3.5, \u4e2d\u6587."]
    texts += [r[1] or "" for r in corpus()]
    got = packing.token_bytes(tokenizer, [t.encode() for t in texts], {})
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_best_fit_keeps_every_capacity():
    length = np.random.default_rng(1).integers(1, 71, 500)
    bins, _ = packing.best_fit(length, 100, 3, 5000.0)
    assert np.bincount(bins, length).max() <= 100 and np.bincount(bins).max() <= 3 and np.bincount(bins, length**2).max() <= 5000


def test_licences_pass_down_the_tree(spark):
    rows = [("a/LICENSE", "x\nReleased under the MIT License."), ("a/b/c.py", "code"), ("a/b/d.py", "Licensed under CC BY-NC 4.0."), ("e/f.py", "the work is under way"), (None, None), ("a/b/c.py", "code")]
    got = [tuple(r) for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).drop("score").collect()]
    assert Counter(got) == Counter([("a/LICENSE", "MIT", None), ("a/b/c.py", "MIT", "a"), ("a/b/c.py", "MIT", "a"), ("a/b/d.py", "CC-BY-NC-4.0", None), ("e/f.py", None, None), (None, None, None)])


def test_licences_by_full_texts_and_headers(spark):
    full = {name: text for name, text in reversed(licences.known_texts())}
    apache = "".join(f"# {line}\n" for line in licences.HEADERS["Apache-2.0"].splitlines())
    # Made-up files around real licence texts.
    rows = [(f"{name}/LICENSE", "Copyright (c) 2020 A. Name\n\n" + text, name) for name, text in full.items()]
    rows += [(f"{name}/src/code.py", "x = 1", name) for name in full]
    rows += [("a.py", f"#!/bin/python\n# Copyright 2021 B. Name\n#\n{apache}import os\nprint(os.name)\n", "Apache-2.0"), ("b.txt", "one two", None)]
    got = {r.path: r.licence for r in licences.licences(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()}
    assert got == {path: name for path, _, name in rows}


def test_licence_statement_among_many_files(spark):
    # Made-up files: common words weigh little, however many files there are.
    rows = [("a.txt", "This project is released under the MIT License.")]
    rows += [(f"{i}.txt", "this project is permitted" if i % 2 else "admit that this is the project") for i in range(20_000)]
    got = licences.licences(spark.createDataFrame(rows, "path string, text string")).where("licence is not null").collect()
    assert [(r.path, r.licence) for r in got] == [("a.txt", "MIT")]


@pytest.mark.parametrize("job,label,least", [(quality.score_quality, "quality", 0.95), (toxicity.score_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, small_dir, job, label, least):
    data = os.path.join(os.path.dirname(small_dir), "sf0.01")
    known = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", label)
    got = job(spark, data).where("held_out").join(known, "doc_id").toPandas()
    assert (got.predicted == got[label]).mean() >= least and got.score.between(0, 1).all()


def test_operators_take_empty_tables(spark, docs):
    none = spark.createDataFrame([], KINDS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [mixing.mixed(none), simhash.keep_one_of_each(none), repeats.without_repeats(none), packing.pack(packing.pieces(none, path))]
    assert [r.count() for r in results] == [0, 0, 0, 0]


def test_pipeline_runs_on_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
