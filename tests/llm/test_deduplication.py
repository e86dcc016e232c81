from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import documents, texts
from txnrisk.llm.fingerprints import near_duplicates
from txnrisk.llm.repeated_text import remove_repeated_text
from txnrisk.operators.components import components


def without_repeats(rows: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [(t or "").encode().split() for t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("window", "bits"), [(35, 27), (35, 8), (5, 20), (1, 20)])
def test_repeated_windows_go_and_nothing_else(spark, window, bits):
    """Also with a sketch so small that it estimates every window as repeated."""
    want = without_repeats(texts(), window)
    got = remove_repeated_text(documents(spark), window=window, sketch_bits=bits).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == dict(enumerate(want))


def test_repeated_rows_lose_all_windows(spark):
    got = remove_repeated_text(documents(spark, copies=2)).collect()
    assert len(got) == 2 * len(texts())
    assert all(r.n_removed == (r.n_words if r.n_words >= 35 else 0) for r in got)


def fingerprint(text: str | None, shingle: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    parts = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(n: int, links: list[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_all_pairs(spark):
    prints = [fingerprint(t, 3) for t in texts()]
    links = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= 2]
    want = reachable(len(prints), links)
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(documents(spark)).collect()}
    assert got == {i: (format(p, "016x"), c) for i, (p, c) in enumerate(zip(prints, want, strict=True))}


def test_links_between_close_fingerprints_are_complete(spark):
    """Fingerprints made by flipping bits, so that many lie right at the limit."""
    from txnrisk.llm.fingerprints import near_links

    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(15)]
    prints = sorted({b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(5))) for b in base for _ in range(20)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    for limit in (1, 2, 3):
        want = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= limit}
        got = near_links(spark.createDataFrame(list(enumerate(signed)), "id long, fp long"), limit).collect()
        assert {tuple(sorted(r)) for r in got} == want


def test_components_of_long_paths_stars_and_odd_links(spark):
    rng = random.Random(2)
    path = list(range(100, 160))
    rng.shuffle(path)
    links = [*zip(path, path[1:], strict=False), *((0, i) for i in range(1, 30)), (29, 200), (200, 200), (7, 7), (1, 0)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    want = reachable(201, links)
    touched = {i for a, b in links if a != b for i in (a, b)}
    assert {i: got.get(i, i) for i in touched} == {i: want[i] for i in touched}
