"""Exact and near duplicates against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import random

import pytest

from brandpulse.llm.components import connected_components
from brandpulse.llm.exact_dedup import drop_exact_copies, exact_copies
from brandpulse.llm.jaccard import keep_one_per_group, similar_documents

SCHEMA = "doc_id long, text string, row string, key int"


def table(spark, texts, schema=SCHEMA):
    """Documents with columns named like those the operators use themselves."""
    return spark.createDataFrame([(i, text, None, i) for i, text in enumerate(texts)], schema)


def test_exact_copies_match_a_grouping(spark):
    texts = ["a", "b", "a", None, "", "A", "a ", "c" * 100_000, "c" * 100_000, "b", "a"]
    found = {r.doc_id: r for r in exact_copies(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_a_full_filter_changes_no_result(spark):
    docs = table(spark, [f"text {i % 300}" for i in range(400)])
    wide, narrow = (exact_copies(docs, bits=bits).orderBy("doc_id").collect() for bits in (1 << 20, 8))
    assert wide == narrow


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(spark):
    docs = table(spark, ["a", "b", "a", None, ""])
    docs = docs.unionByName(docs.where("doc_id = 1"))
    kept = drop_exact_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 4]
    assert exact_copies(docs).count() == 5
    assert drop_exact_copies(docs.limit(0)).count() == 0 and exact_copies(docs.limit(0)).count() == 0


def shingled(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(links, nodes):
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def brute_force(texts, n, low, high):
    sets = [shingled(text, n) for text in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i]
             and high * len(sets[i] & sets[j]) >= low * len(sets[i] | sets[j])]
    return {i: (len(sets[i]), c) for i, c in components(links, range(len(sets))).items()}


def variants(draw, words, count, edits):
    """Copies of a passage with up to ``edits`` words replaced by new ones or by each other."""
    for _ in range(count):
        own = list(words)
        for _ in range(draw.randint(0, edits)):
            own[draw.randrange(len(own))] = draw.choice([f"new{draw.randrange(40)}", draw.choice(words)])
        yield " ".join(own)


@pytest.mark.parametrize(("n", "threshold", "low", "high", "seed"), [(3, 0.9, 9, 10, 1), (5, 0.8, 4, 5, 2), (2, 0.5, 1, 2, 3)])
def test_similar_documents_match_brute_force(spark, n, threshold, low, high, seed):
    draw = random.Random(seed)
    texts = [None, "", " \t", "one", "One", "one two", "one two three four", "four three two one"]
    line = [f"common{i}" for i in range(12)]
    texts += [" ".join(line + [f"w{draw.randrange(60)}" for _ in range(draw.randint(1, 20))]) for _ in range(80)]
    for size, count, edits in ((60, 90, 5), (200, 50, 9), (25, 12, 2)):
        texts += variants(draw, [f"b{size}x{draw.randrange(400)}" for _ in range(size)], count, edits)
    texts += [texts[-1]] * 3
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in
             similar_documents(table(spark, texts), n=n, threshold=threshold).collect()}
    assert found == brute_force(texts, n, low, high)


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, ["a b c d e f g h i j k l m n o p q r s t u v w x y z", None,
                         "a b c d e f g h i j k l m n o p q r s t u v w x y zz", "other words here"])
    kept = keep_one_per_group(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (1, 0)]
    links += [(draw.randrange(200, 260), draw.randrange(200, 260)) for _ in range(40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = components(links, {n for link in links if link[0] != link[1] for n in link})
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
