"""Benchmark passages, packing, language model, resampling, licences and fixity on small tables."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from brandpulse.llm import backoff, packing
from brandpulse.llm.backoff import score_documents
from brandpulse.llm.decontaminate import drop_contaminated, find_contamination
from brandpulse.llm.fixity import audit_replicas
from brandpulse.llm.importance import kth_largest, resample
from brandpulse.llm.langid import keep_identified, train
from brandpulse.llm.licenses import NAMES, TEXTS, find_licenses
from brandpulse.llm.packing import PieceTokenizer, pack_documents, plan_sequences
from brandpulse.llm.queries import read_tokenizer
from brandpulse.llm.storage import stored

DOCS = "doc_id long, text string, id string, length int"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], DOCS)


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_contamination_matches_brute_force(spark):
    draw = random.Random(3)
    word = lambda: f"W{draw.randrange(300)}"
    items = [(i, " ".join(word() for _ in range(draw.choice([1, 4, 9, 10, 11, 30])) )) for i in range(25)]
    items += [(25, items[3][1]), (26, None), (27, "?!"), (None, "lonely item without an id"), (28, items[5][1] + " tail")]
    texts = [None, "", "...", "Lonely-item, WITHOUT an id"]
    for _ in range(120):
        own = [word() for _ in range(draw.randint(0, 60))]
        source = words_of(draw.choice(items)[1])
        start = draw.randrange(len(source) + 1)
        own[len(own) // 2:len(own) // 2] = source[start:start + draw.choice([5, 9, 10, 14, 30])]
        texts.append(", ".join(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in find_contamination(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, hit_items = words_of(text), set(), set()
        for item, item_text in items:
            own = words_of(item_text)
            size = min(10, len(own))
            windows = {tuple(own[j:j + size]) for j in range(len(own) - size + 1)} if own else set()
            for j in range(len(words) - size + 1) if own else []:
                if tuple(words[j:j + size]) in windows:
                    hit.update(range(j, j + size))
                    hit_items.add(str(item) if item is not None else None)
        assert (found[i].n_words, found[i].n_hit) == (len(words), len(hit)), text
        assert found[i].items == sorted(hit_items - {None})
        assert sum(s.end - s.start for s in found[i].spans) == len(hit)
    clean = {i for i in found if found[i].n_hit == 0}
    assert {r.doc_id for r in drop_contaminated(documents(spark, texts), benchmark).collect()} == clean
    assert find_contamination(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("special_tokens", [True, False])
def test_packing_is_a_round_trip(spark, special_tokens):
    from tokenizers import Tokenizer
    draw = random.Random(4)
    texts = [None, "", " ", "a  b   c\n \n d", "<|endoftext|>", "a  <|endoftext|>  b", "x" * 3000, "\t y  z \x85 　 é"]
    texts += ["".join(draw.choice(" \n'éab1.,中") for _ in range(draw.randrange(400))) for _ in range(150)]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = not special_tokens
    rows = pack_documents(documents(spark, texts), read_tokenizer(), capacity=64, special_tokens=special_tokens).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, start = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for piece in range(len(pieces[i])):
            r = pieces[i][piece]
            part = np.array(ids[start:start + r.length], "<u4").tobytes()
            assert (r.start, bytes(r.ids)) == (start, part) and (piece == 0 or r.length == 64)
            start += r.length
        assert start == len(ids)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    assert pack_documents(documents(spark, []), read_tokenizer()).count() == 0


def test_a_word_is_tokenised_once_whatever_follows_it():
    tokenizer, given = PieceTokenizer(read_tokenizer(), True, 2), []

    class Recorder:
        def encode_batch_fast(self, texts, plain=tokenizer.tokenizer, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    tokenizer.tokenizer = Recorder()
    for text in ("A word, word. word!\n word", "The word; word\nand word?"):
        tokenizer.encode(pa.array([text]))
    assert " ".join(given).count("word") == 1


@pytest.mark.parametrize("remembered", [packing.REMEMBERED, 500])
def test_cut_texts_have_the_tokens_of_whole_ones(monkeypatch, remembered):
    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    monkeypatch.setattr(packing, "TOGETHER", 2000)
    draw, tokenizer = random.Random(8), PieceTokenizer(read_tokenizer(), True, 2)
    some = ["it's", "don't", "e\u0301a", "été", "Слово", "ab1", "x×y", "中文", "-", "...", ",", "'", "_", "\n", "\t", "\xa0", "\x1c", "", "<|endoftext|>"]
    texts = ["".join(draw.choice(some[:-1] if i % 9 else some) + draw.choice(["", " ", " "]) for _ in range(draw.randrange(40))) for i in range(600)]
    rows = pa.RecordBatch.from_pydict({"text": texts})
    parts = list(packing._parts(rows))
    assert len(parts) > 5 and pa.Table.from_batches(parts).to_pydict() == {"text": texts}
    found = []
    for part in parts:
        counts, ids = tokenizer.encode(part["text"])
        found += [own.tolist() for own in np.split(np.frombuffer(ids, "<u4")[:counts.sum()], np.cumsum(counts)[:-1])]
    assert found == [tokenizer.tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_every_piece_once(seed):
    draw = np.random.default_rng(seed)
    histogram = draw.integers(0, 50, 101) * (draw.random(101) < 0.5)
    histogram[0] = 0
    used = np.zeros_like(histogram)
    for lengths, times in plan_sequences(histogram):
        assert times > 0 and sum(lengths) <= 100
        for length in lengths:
            used[length] += times
    assert (used == histogram).all()


@pytest.mark.parametrize("share", [backoff.FREQUENT, 0.01, 0.1])
def test_backoff_scores_match_direct_counts(spark, monkeypatch, share):
    """Which words and runs count as frequent changes no score."""
    monkeypatch.setattr(backoff, "FREQUENT", share)
    draw = random.Random(6)
    texts = [None, "", "one", "One two"] + [" ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(40))) for _ in range(60)]
    texts += [" ".join(f"w{int(draw.paretovariate(0.5)) % 500}" for _ in range(30)) for _ in range(30)] + ["rare pair", "a rare pair b"]
    split = [(text or "").lower().split() for text in texts]
    seen = Counter(tuple(own[i:i + n]) for own in split for n in (1, 2, 3) for i in range(len(own) - n + 1))
    total = sum(map(len, split))

    def score(run):
        if len(run) == 1:
            return seen[run] / total
        return seen[run] / seen[run[:-1]] if seen[run] >= 2 else 0.4 * score(run[1:])

    for r in score_documents(documents(spark, texts)).collect():
        own = split[r.doc_id]
        expected = sum(math.log(score(tuple(own[max(0, i - 2):i + 1]))) for i in range(len(own)))
        assert r.n_words == len(own) and r.log_score == pytest.approx(expected)
        assert (r.mean_log_score is None) == (not own)
    assert score_documents(documents(spark, [])).count() == 0


def test_resampling_prefers_the_target(spark):
    draw = random.Random(7)
    good, bad = [f"good{i}" for i in range(30)], [f"bad{i}" for i in range(30)]
    texts = [" ".join(draw.choices(good if i % 2 else bad, k=30)) for i in range(400)] + [None, ""]
    targets = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    rows = resample(documents(spark, texts), targets, 0.4).collect()
    chosen = [r.doc_id for r in rows if r.selected]
    assert len(rows) == len(texts) and len(chosen) == round(0.4 * len(texts))
    assert sum(i % 2 for i in chosen) > 0.95 * len(chosen)
    assert resample(documents(spark, []), targets, 0.4).count() == 0


def test_kth_largest_matches_sorting(spark):
    draw = random.Random(8)
    values = [draw.gauss(0, 10 ** draw.randint(-3, 9)) for _ in range(500)] + [1.5] * 20
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 260, 519, 520):
        assert kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


def test_licences_are_found_in_any_spelling(spark):
    wrapped = "Copyright (c) 2020 Somebody\n\n" + " ".join(TEXTS["MIT"].split()).upper()
    texts = [wrapped, "Intro\nReleased under the MIT Licence!\nmore", "THIS WORK IS LICENSED UNDER CC BY-SA 4.0",
             "the MIT license is short", None, "", "para\n\n" + TEXTS["ISC"].strip().replace("\n\n", "\n") + "\n\nend"]
    found = {(r.doc_id, r.license_id, r.scope, r.position) for r in find_licenses(documents(spark, texts)).collect()}
    assert found == {(0, "MIT", "document", 0), (1, "MIT", "line", 1), (2, "CC-BY-SA-4.0", "document", 0),
                     (6, "ISC", "paragraph", 1)}
    assert find_licenses(documents(spark, [])).count() == 0


def test_whole_licences_headers_and_spdx_lines_are_found(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"]
    texts = [TEXTS[name] for name in names] + [TEXTS["Apache-2.0"].split("END OF TERMS")[0]]
    texts += ["# SPDX-License-Identifier: " + name for name in NAMES]
    apache = """/*
 * Copyright 2020 Somebody
 *
 * Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
 * except in compliance with the License. You may obtain a copy of the License at
 *
 *     https://www.apache.org/licenses/LICENSE-2.0
 */
int main() {}"""
    gnu = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

print()"""
    found = find_licenses(documents(spark, [*texts, apache, gnu])).collect()
    whole = {r.doc_id: r.license_id for r in found if r.scope == "document"}
    assert [whole.get(i) for i in range(len(texts))] == [*names, "Apache-2.0", *NAMES]
    assert {(r.doc_id - len(texts), r.license_id) for r in found if r.doc_id >= len(texts)} == {(0, "Apache-2.0"), (1, "GPL-2.0")}


def test_licences_are_found_as_people_write_them(spark):
    mit, bsd = TEXTS["MIT"].strip(), TEXTS["BSD-3-Clause"].strip()
    commented = "\n".join(f"// {line}".rstrip() for line in mit.split("\n"))
    texts = ["The MIT License (MIT)\n\nCopyright (c) 2015 Jane Doe\n\n" + mit, "Copyright Jane Doe and contributors\n\n" + mit,
             "Copyright 2001, Jane Doe\nAll rights reserved.\n\n" + bsd, f"# Tool\n\nIt works.\n\n## Licence\n{mit}\n\nThanks!",
             f"{commented}\nint main() {{}}", f"one\n\n{mit}\n\ntwo\n\n{bsd}", mit[:-30] + "\n\nand so on", "x " + mit.replace("deal", "trade"),
             "word" + "\n" * 100_000 + "word", " \n" * 100_000, "\n\n\n" + mit.replace("\n\n", "\n" * 5000)]
    found = {(r.doc_id, r.license_id, r.scope) for r in find_licenses(documents(spark, texts)).collect()}
    assert found == {(0, "MIT", "document"), (1, "MIT", "document"), (2, "BSD-3-Clause", "document"), (3, "MIT", "passage"),
                     (4, "MIT", "passage"), (5, "MIT", "passage"), (5, "BSD-3-Clause", "passage"), (10, "MIT", "document")}


def test_fixity_audit_finds_exactly_the_damage(spark):
    schema = "file string, offset long, payload string, node int"
    rows = [(f"f{i % 3}", i * 700, f"record {i}" * 20, 0) for i in range(600)] + [("g", 0, None, 0), (None, 5, "x", 0)]
    # Made-up corruption: changed, lost and added records.
    other = [(f, o, "changed" if o == 1400 else p, n) for f, o, p, n in rows if o not in (7000, 70_000)] + [("new", 3, "y", 1)]
    primary, replica = spark.createDataFrame(rows + rows[:5], schema), spark.createDataFrame(other, schema)
    found = {(r.file, r.offset, r.status) for r in audit_replicas(primary, replica, range_bytes=4096, fanout=4).collect()}
    assert found == {("f2", 1400, "altered"), ("f1", 7000, "missing"), ("f1", 70_000, "missing"), ("new", 3, "extra")}
    assert audit_replicas(primary, primary).count() == 0
    assert audit_replicas(primary.limit(0), primary.limit(0)).count() == 0


def test_tokenizer_folder_can_be_named():
    assert read_tokenizer(os.environ["TOKENIZER_DIR"]) == read_tokenizer()


def test_backoff_counts_runs_in_parts(spark, monkeypatch):
    """Each part of the runs counts its own, over chunks that come from several partitions, and a task gets few texts at a time."""
    monkeypatch.setattr(backoff, "LEAST_PARTS", 5)
    asked = []
    monkeypatch.setattr(backoff, "stored", lambda rows, job: asked.append((job, stored(rows, job))) or asked[-1][1])
    docs = documents(spark, ["a b c", " A b\tc ", "a b d", "b c"] * 3).repartition(4)
    scores = {r.doc_id % 4: r.log_score for r in score_documents(docs).collect()}
    assert scores[0] == scores[1] == pytest.approx(math.log(9 / 33) + math.log(9 / 9) + math.log(6 / 9))
    assert scores[3] == pytest.approx(math.log(12 / 33) + math.log(9 / 12))
    (_, chunks), (_, pairs), (_, triples) = asked
    assert chunks.count() == 4 and {r.part for r in pairs.unionByName(triples).collect()} <= set(range(5))
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "8m"


def test_filters_hand_few_texts_to_python_at_a_time(spark):
    """The setting must still hold when the caller reads what a filter returns."""
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = documents(spark, ["one two three"])
    model = train([b"one two three", b"un deux trois"], ["en", "fr"], epochs=1)
    for keep in (lambda: keep_identified(docs, model), lambda: drop_contaminated(docs, spark.createDataFrame([("i", "one")], "item_id string, text string"))):
        spark.conf.set(size, "64m")
        keep()
        assert spark.conf.get(size) == "8m"
