"""Cheapest repair of damaged conversations.

A conversation is sound if an optional system turn comes first and then user and
assistant alternate, ending with the assistant. Turns can be kept, given to
another speaker, deleted, or inserted without text, each at a cost, and the
cheapest set of edits wins.

Edits are deductions in a weighted hypergraph. An item says that the first i
turns are dealt with and who spoke last. A rule joins an item with an edit of the
next turn, or with an inserted turn, into a further item. Items wait on an agenda
and leave it in the order of (cost, turns dealt with, audit). No rule ever leads
to an earlier place in that order, so an item is final when it first leaves the
agenda, and work ends with the first sound conversation.

A long conversation is read in blocks, of which only the best way to each last
speaker is carried on. Two ways of equal cost to one item never differ by
inserted turns alone, so neither audit begins with the other, and which of them
comes first doesn't depend on what follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_batches

REROLE, DELETE, INSERT = 1, 2, 5
#: What a turn that breaks off costs, unless it is deleted.
TRUNCATED = 5

#: Who may speak after the last speaker (none: nobody yet), by initial.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: From any last speaker, inserted and deleted turns lead to where any other stands for this much.
DETOUR = 2 * INSERT

#: Turns, and characters of text, that are held at a time.
BLOCK_TURNS = 200
BLOCK_CHARS = 4_000_000

SPACE = " \t\n\x0b\x0c\r"


@dataclass
class Turn:
    role: str
    text: str
    #: Blank or repeated turns have to go.
    unusable: bool
    truncated: bool


@dataclass
class Way:
    """The best edits so far that lead to one last speaker."""

    cost: int = 0
    #: Ways are ordered by rank, then by the letters that they have beyond others of the same rank.
    rank: int = 0
    beyond: str = ""
    #: The audit as a chain of pieces, last first.
    audit: tuple | None = None
    digest: object = field(default_factory=hashlib.sha256)


def _edits(turn: Turn) -> Iterator[tuple[int, str, str, str]]:
    """What can be done with a turn: cost, letter, the speaker's initial (none: deleted) and role."""
    yield DELETE, "D", "", ""
    if turn.unusable:
        return
    extra = TRUNCATED if turn.truncated else 0
    if turn.role[:1] in ("s", "u", "a"):
        yield extra, "K", turn.role[0], turn.role
    for initial, role in ROLES.items():
        yield REROLE + extra, "R", initial, role


def derive(turns: list[Turn], ways: dict[str, Way], last: bool) -> dict[str, Way]:
    """Carry the best ways through some more turns; of the last turns, only the best way to a sound end."""
    order, final, ends = count(), {}, []
    agenda = [(way.cost, 0, way.rank, way.beyond, next(order), speaker, None) for speaker, way in ways.items()]
    agenda.sort()
    edits = [list(_edits(turn)) for turn in turns]
    while agenda:
        cost, i, rank, audit, _, speaker, step = heappop(agenda)
        if (i, speaker) in final:
            continue
        if ends and cost > ends[0][1] + DETOUR:
            break
        final[i, speaker] = step
        if i == len(turns) and (not last or speaker in ENDS):
            ends.append((speaker, cost, rank, audit))
            if last:
                break
        for initial, role in ROLES.items():
            if initial in NEXT[speaker]:
                heappush(agenda, (cost + INSERT, i, rank, audit + "I", next(order), initial, (i, speaker, "I", role)))
        if i < len(turns):
            for extra, letter, initial, role in edits[i]:
                if not initial or initial in NEXT[speaker]:
                    heappush(agenda, (cost + extra, i + 1, rank, audit + letter, next(order), initial or speaker, (i, speaker, letter, role)))

    found, root, new_rank = {}, None, -1
    for speaker, cost, rank, audit in sorted(ends, key=lambda e: e[2:]):
        if root is None or root[0] != rank or not audit.startswith(root[1]):
            root, new_rank = (rank, audit), new_rank + 1
        found[speaker] = _follow(turns, ways, final, (len(turns), speaker), Way(cost, new_rank, audit[len(root[1]) :]))
    return found


def _follow(turns: list[Turn], ways: dict[str, Way], final: dict, at: tuple[int, str], way: Way) -> Way:
    """Complete a way with the audit and the digest of the edits that led to it."""
    steps = []
    while final[at]:
        steps.append(final[at])
        at = final[at][:2]
    steps.reverse()
    before = ways[at[1]]
    way.audit, way.digest = (before.audit, "".join(s[2] for s in steps)), before.digest.copy()
    for i, speaker, letter, role in steps:
        if letter != "D":
            text = "" if letter == "I" else turns[i].text
            way.digest.update(f"{chr(10) if speaker else ''}{role}:{text}".encode("utf-8", "replace"))
    return way


class Conversation:
    """Takes the turns of one conversation in order and reports its faults and its repair."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first_turn = self.last_turn = None
        self.distinct_turns = 0
        self.last_initial: str | None = None
        self.held: list[Turn] = []
        self.chars = 0
        self.ways = {"": Way()}

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None:
            self.distinct_turns += turn != self.last_turn
            self.last_turn = turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        self.illegal += self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au")
        self.last_initial = role[:1]
        end = text.rstrip(SPACE)[-1:]
        blank, truncated = not end, not repeated and end not in ("", ".", "!", "?")
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += truncated
        self.held.append(Turn(role, text, blank or repeated, truncated))
        self.chars += len(text)
        if len(self.held) >= BLOCK_TURNS or self.chars >= BLOCK_CHARS:
            self.ways = derive(self.held, self.ways, last=False)
            self.held, self.chars = [], 0

    def result(self) -> tuple:
        (best,) = derive(self.held, self.ways, last=True).values()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns
        pieces, chain = [], best.audit
        while chain:
            chain, piece = chain
            pieces.append(piece)
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, best.cost,
                "".join(reversed(pieces)), best.digest.hexdigest())


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _repair(schema: pa.Schema):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.result()] if current else []
                    current = Conversation(conv_id)
                current.add(turn, role, text, repeated)
            if done:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
                done = []
        if current:
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(current.result(), schema, strict=True)], schema=schema)
    return work


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conversations``, a table with the column ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    don't matter. Turns are read in order of ``turn``, those without a number
    first, equal numbers by role and text. A null role or text counts as empty,
    and a turn whose role begins with none of s, u and a can't be kept as it is.
    Turns without a conversation id form one conversation.

    Returns ``gaps`` (turn numbers missing between the first and the last), how
    many turns are ``blank``, else ``duplicate`` (role and text came before),
    else ``truncated`` (the last character that is no space isn't one of
    ``.!?``), how many neighbours are ``illegal``, the repair's ``cost``, its
    ``audit`` (initials of keep, rerole, delete and insert, in order; the first
    in the alphabet among the cheapest) and ``repaired_sha256``, a digest of the
    repaired turns as ``role:text`` lines. A conversation without turns has
    zeros and an empty audit.

    The digest is one running checksum, so one task reads a conversation from
    start to end, holding a block of turns at a time.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Both orders hold within the partitions of one shuffle.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = filled.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    ordered = marked.sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.select("conv_id").schema
    fields = f"conv_id {kind[0].dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"
    arrow = turns.sparkSession.createDataFrame([], fields).toArrow().schema
    repaired = map_batches(ordered, _repair(arrow), fields).withColumnRenamed("conv_id", "__id")
    ids = conversations.select("conv_id").distinct()
    return ids.join(repaired, F.col("conv_id").eqNullSafe(F.col("__id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
