from __future__ import annotations

import hashlib
import itertools
import random
import re

from txnrisk.llm import conversation_repair
from txnrisk.llm.conversation_repair import Conversation, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def brute_force(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Try every way to edit a few turns, with up to two turns inserted at each place."""
    choices, seen = [], set()
    for role, text in rows:
        end = text.strip(conversation_repair.SPACE)[-1:]
        edits = [(2, "D", None)]
        if end and (role, text) not in seen:
            extra = 0 if end in ".!?" else 5
            edits += [(extra, "K", (role, text)), (1 + extra, "R", ("user", text)), (1 + extra, "R", ("assistant", text))]
        seen.add((role, text))
        choices.append(edits)
    user, assistant = (5, "I", ("user", "")), (5, "I", ("assistant", ""))
    gaps = [[], [user], [assistant], [user, assistant], [assistant, user]]
    best = None
    for picked in itertools.product(*choices):
        for inserted in itertools.product(gaps, repeat=len(rows) + 1):
            if sum(map(len, inserted)) > 2:
                continue
            steps = [*inserted[0], *(s for edit, gap in zip(picked, inserted[1:]) for s in (edit, *gap))]
            kept = [s[2] for s in steps if s[2]]
            if SOUND.fullmatch("".join(r[0] for r, _ in kept)):
                digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
                found = sum(s[0] for s in steps), "".join(s[1] for s in steps), digest
                best = min(best or found, found)
    return best


def made_up(rng: random.Random, n: int) -> list[tuple[str, str]]:
    """Made-up turns, many of them damaged."""
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", " "]), rng.choice(["a.", "b!", "c?", "d. ", "cut", " ", "e.", "f."])) for _ in range(n)]


def repaired(rows: list[tuple[str, str]]) -> tuple:
    conversation, seen = Conversation(1), set()
    for i, row in enumerate(rows):
        conversation.add(i, *row, row in seen)
        seen.add(row)
    return conversation.result()


def test_repair_is_the_cheapest_of_all():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 3, 3):
        for _ in range(25):
            rows = made_up(rng, n)
            assert repaired(rows)[-3:] == brute_force(rows), rows


def test_blocks_dont_change_the_result(monkeypatch):
    rng = random.Random(2)
    for _ in range(150):
        rows = made_up(rng, rng.randrange(1, 40)) if rng.random() < 0.7 else [(" ", f"{i}.") for i in range(rng.randrange(1, 30))]
        whole = repaired(rows)
        for size in (1, 2, 7):
            monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", size)
            assert repaired(rows) == whole, rows
        monkeypatch.undo()


def test_conversations_in_a_table(spark):
    """Made-up turns with faults, nulls, ties and a conversation of thousands of turns."""
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 4, "user", "More"), (1, 4, "user", "More"), (1, None, None, None),
            (None, None, "assistant", "x."), (3, 7, "user", "Only this!")]
    rows += [(4, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(4000)]
    turns = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn int, role string, text string, cost string").repartition(5)
    ids = spark.createDataFrame([(1,), (1,), (None,), (2,), (3,), (4,)], "conv_id long")
    out = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert out == {
        1: (2, 1, 1, 1, 2, 6, "DKKDD", digest("user:Hi.", "assistant:Hello.")),
        None: (0, 0, 0, 0, 0, 2, "D", digest()),
        2: (0, 0, 0, 0, 0, 0, "", digest()),
        3: (0, 0, 0, 0, 0, 2, "D", digest()),
        4: (0, 0, 0, 0, 0, 0, "K" * 4000, digest(*(f"{r}:{t}" for _, _, r, t in rows[7:]))),
    }
    assert repair_conversations(turns.limit(0), ids.limit(0)).count() == 0
