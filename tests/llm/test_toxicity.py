from __future__ import annotations

import random

import numpy as np

from tests.llm.corpus import documents, sentence
from txnrisk.llm.toxicity import gram_hashes, score_toxicity, train_toxicity

#: Made-up stems that stand for insults; each takes many endings.
STEMS = ["grumbl", "snorkf", "blathw"]


def test_n_grams_stay_within_their_text():
    alone = [gram_hashes([t])[0].tolist() for t in (b"Some words", b"", None, "été".encode(), b"\xff broken")]
    hashes, text = gram_hashes([b"Some words", b"", None, "été".encode(), b"\xff broken"])
    assert [sorted(hashes[text == i].tolist()) for i in range(5)] == [sorted(a) for a in alone]
    assert alone[1] == alone[2] == []
    assert gram_hashes([b"some-WORDS"])[0].tolist() == alone[0]


def test_held_out_documents_are_told_apart_by_stems_in_new_endings(spark):
    """Made-up prose; every third text holds a few stems with endings that no other text shares."""
    rng = random.Random(4)

    def text(i: int) -> str:
        words = sentence(rng, rng.choice((12, 80, 600)), 3000).split()
        if i % 3 == 0:
            for _ in range(1 + len(words) // 25):
                words.insert(rng.randrange(len(words)), rng.choice(STEMS) + "".join(rng.choices("abcdefgh", k=4)))
        return " ".join(words)

    docs = documents(spark, [*(text(i) for i in range(600)), None, "", "..."])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(0, 1), (1, None), (2, 1), (None, 1), (601, 7)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    rows = score_toxicity(docs, model).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == 603 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 3 == 0) for i in range(300, 600)]
    assert np.mean(right) > 0.97
    assert scores[600] == scores[601] == scores[602] < 0.5


def test_without_labels_of_both_kinds_nothing_is_toxic(spark):
    docs = documents(spark, ["one text", "another text", None])
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, toxic int")
    assert train_toxicity(docs, labels) is None
    assert train_toxicity(docs, labels.limit(0)) is None
    assert [r.score for r in score_toxicity(docs, None).collect()] == [0, 0, 0]
    assert score_toxicity(docs.limit(0), None).count() == 0
