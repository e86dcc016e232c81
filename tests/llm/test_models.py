from __future__ import annotations

import itertools
import random

import numpy as np

from tests.llm.corpus import documents, sentence
from txnrisk.llm.decontamination import common_words, drop_benchmark_texts, find_benchmark_texts, word_places
from txnrisk.llm.line_quality import Chains, keep_good, score_quality, train_line_quality


def test_marginals_equal_the_sum_over_all_labelings():
    rng = np.random.default_rng(0)
    lengths, stay = np.array([3, 1, 5, 2]), 0.7
    logits = rng.normal(size=lengths.sum())
    good, same = Chains(lengths).marginals(logits, stay)
    at = 0
    for n in lengths:
        total, ones, alike = 0.0, np.zeros(n), np.zeros(n)
        for labels in itertools.product((0, 1), repeat=int(n)):
            equal = np.array([a == b for a, b in itertools.pairwise(labels)] + [False])
            weight = np.exp(np.dot(labels, logits[at : at + n]) + stay * equal.sum())
            total, ones, alike = total + weight, ones + weight * np.array(labels), alike + weight * equal
        np.testing.assert_allclose(good[at : at + n], ones / total)
        np.testing.assert_allclose(same[at : at + n], alike / total)
        at += n


def test_held_out_documents_are_told_apart(spark):
    """Made-up prose against made-up junk, with labels for half of the documents only."""
    rng = random.Random(3)
    prose = lambda: "\n".join(sentence(rng, rng.randrange(5, 15), 5000) + "." for _ in range(4))
    junk = lambda: "\n".join("### " + " | ".join(sentence(rng, 6, 5000).upper().split()) for _ in range(4))
    rows = [prose() if i % 3 else junk() for i in range(300)]
    docs = documents(spark, [*rows, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(1, 1), (2, None), (9999, 1)], "doc_id long, quality int")
    field = train_line_quality(docs, labels)
    scores = {r[0]: r[1] for r in score_quality(docs, field).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(150, 300)]
    assert np.mean(right) > 0.97
    assert 0 <= scores[300] == scores[301] <= 1
    kept = keep_good(docs, field, 0.5)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    assert train_line_quality(docs, labels.limit(0)) is None
    assert {r[1] for r in score_quality(docs, None).collect()} == {0.5}


def test_documents_of_many_lines_train_the_field(spark):
    """Made-up documents that all have more lines than are taken from one."""
    rng = random.Random(7)
    rows = ["\n".join((sentence(rng, 9, 5000) if i % 2 else "## || " + sentence(rng, 3, 5000).upper()) for _ in range(30)) for i in range(80)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scores = {r[0]: r[1] for r in score_quality(docs, train_line_quality(docs, labels, sample_lines=10)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(40, 80))


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 70))] for _ in range(2))
        table = [[0] * (len(b) + 1)]
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(table[-1][j] + 1 if x == y else max(table[-1][j + 1], row[-1]))
            table.append(row)
        assert common_words(word_places(a), len(a), b) == table[-1][-1]


def test_copies_and_rewordings_of_benchmark_items_are_found(spark):
    rng = random.Random(6)
    items = [sentence(rng, n, 3000) for n in (1, 3, 8, 15, 24, 40, 59, 130)]
    reworded = items[6].split()
    for i in (9, 30, 47):
        reworded[i] = "other"
    del reworded[20]
    clean = [sentence(rng, 150, 3000) for _ in range(60)]
    held = [f"{sentence(rng, rng.randrange(40), 3000)} {item.upper()}, {sentence(rng, 30, 3000)}" for item in items[2:]]
    docs = documents(spark, [*clean, *held, f"{clean[0]} {' '.join(reworded)} {clean[1]}", None, "", "..."])
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_texts(docs, benchmark.where("item_id > 1")).collect()}
    assert found == {(60 + i, i + 2) for i in range(6)} | {(66, 6)}
    kept = drop_benchmark_texts(docs, benchmark.where("item_id > 1"))
    assert {r.doc_id for r in kept.collect()} == {*range(60), 67, 68, 69}
    assert find_benchmark_texts(docs, benchmark.limit(0)).count() == 0


def test_reworded_items_are_found_as_a_search_of_every_place_finds_them(spark):
    """Made-up items with other words at the start or throughout, against an alignment at every word."""
    rng = random.Random(8)
    items = [sentence(rng, rng.randrange(16, 60), 3000) for _ in range(60)]
    rows, expected = [], set()
    for nth, item in enumerate(items):
        words = item.split()
        part, share = ((0.25, 1.0), (1.0, 0.2))[nth % 2]
        copy = " ".join(sentence(rng, 1, 3000) if i < part * len(words) and rng.random() < share else word for i, word in enumerate(words))
        rows.append(f"{sentence(rng, rng.randrange(40), 3000)} {copy} {sentence(rng, 20, 3000)}")
        text, n = rows[-1].split(), len(words)
        if any(common_words(word_places(words), n, text[at : at + n]) >= 0.7 * n for at in range(len(text) - n + 1)):
            expected.add((nth, nth))
    clean = [sentence(rng, 200, 3000) for _ in range(600)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_texts(documents(spark, rows + clean), benchmark).collect()}
    assert len(expected) > 50
    assert len(found & expected) >= 0.9 * len(expected)
    assert all(doc == item for doc, item in found)


def test_exact_copies_are_found_however_common_or_short_their_texts_are(spark):
    rng = random.Random(9)
    item = sentence(rng, 25, 3000)
    long = [sentence(rng, 300, 3000) for _ in range(60)]
    cases = {
        "the only document is the item": ([item], {0}),
        "a short document among long ones": ([*long, item], {60}),
        "the end of a document": ([*long, f"{sentence(rng, 35, 3000)} {item}"], {60}),
        "every document has it": ([f"{text[:90]} {item} {text}" for text in long[:20]], set(range(20))),
    }
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    for name, (rows, expected) in cases.items():
        found = {r.doc_id for r in find_benchmark_texts(documents(spark, rows), benchmark).collect()}
        assert found == expected, name
