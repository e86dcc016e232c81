"""Chat turns with typed content, as training text.

A turn's content is a list of parts: text, image, audio or document. A visitor
walks the parts in order. Text is written out; every other part leaves an
ordered placeholder, an attachment record that says what belongs there, and the
number of tokens it will take once a model expands it.

A formatted turn is ``<turn role>``, the content and ``</turn>``. Inside texts
and roles each ``<``, ``>`` and backslash gets a backslash before it, so nothing a
speaker writes can look like a marker, and the original comes back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import map_batches

#: Fields that a content part can have beside ``kind``.
PART_FIELDS = ("text", "ref", "width", "height", "seconds", "pages")
ATTACHMENT = "struct<nth:int,kind:string,ref:string,tokens:long>"

#: Side of the square image patch behind one token, and tokens of a second of
#: audio and of a document page.
PATCH = 28
AUDIO_TOKENS = 25
PAGE_TOKENS = 1000

_TURN = re.compile(r"<turn ((?:[^<>\\]|\\.)*)>(.*)</turn>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"(?<!\\)((?:\\\\)*)<(?:image|audio|document) \d+>")
_ESCAPE = re.compile(r"[<>\\]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of one turn."""

    def __init__(self):
        self.pieces: list[str] = []
        self.attachments: list[dict] = []
        self.tokens = 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        text = part["text"] or ""
        self.pieces.append(escape(text))
        self.tokens += len(text.split())

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / PATCH) * math.ceil((part["height"] or 0) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * PAGE_TOKENS)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']!r}")

    def _attach(self, part: dict, tokens: int) -> None:
        tokens = max(1, tokens)
        self.pieces.append(f"<{part['kind']} {len(self.attachments)}>")
        self.attachments.append({"nth": len(self.attachments), "kind": part["kind"], "ref": part["ref"], "tokens": tokens})
        self.tokens += tokens


def text_part(text: Column) -> Column:
    """The content of a plain text turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).alias("parts")


def _format(learned: str):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, ends, attachments, tokens = [], [], [], [], []
            for role, parts in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                visitor = PartVisitor()
                for part in parts or []:
                    visitor.visit(dict.fromkeys(PART_FIELDS) | part)
                head, body = f"<turn {escape(role or '')}>", "".join(visitor.pieces)
                texts.append(f"{head}{body}</turn>\n")
                starts.append(len(head))
                ends.append(len(head) + len(body) if role == learned else len(head))
                attachments.append(visitor.attachments)
                tokens.append(visitor.tokens)
            kind = pa.list_(pa.struct([("nth", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
            yield pa.record_batch({"conv": batch.column(0), "turn": batch.column(1), "formatted": pa.array(texts, pa.string()), "loss_from": pa.array(starts, pa.int64()),
                                   "loss_to": pa.array(ends, pa.int64()), "attachments": pa.array(attachments, kind), "n_tokens": pa.array(tokens, pa.int64())})
    return work


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 parts_col: str = "parts", learned_role: str = "assistant") -> DataFrame:
    """Every turn as training text.

    ``parts_col`` is a list of parts with ``kind`` and any of
    ``PART_FIELDS``. Returns the conversation and turn columns, ``formatted``, the loss
    mask as the range ``loss_from`` to ``loss_to`` of its characters (empty
    unless the role is ``learned_role``), ``attachments`` and ``n_tokens``. A
    conversation is its turns' texts one after another; it stays one row for each
    turn, so that a conversation of any length fits. Null parts, texts and roles
    count as empty; repeated rows are formatted each.
    """
    schema = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn")).schema
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    out = map_batches(turns.select(conv_col, turn_col, role_col, parts_col), _format(learned_role),
                      f"{kinds}, formatted string, loss_from long, loss_to long, attachments array<{ATTACHMENT}>, n_tokens long")
    return out.withColumnsRenamed({"conv": conv_col, "turn": turn_col})


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its attachments."""
    role, body = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(_PLACEHOLDER.sub(r"\1", body))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over turns that arrive sorted by conversation; holds one turn at a time."""
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, state = None, None

    def row() -> pa.RecordBatch:
        n, turns, loss_chars, loss, chars = state
        values = [conv, pa.array([n], pa.int64()), [turns.hexdigest()], pa.array([loss_chars], pa.int64()), [loss.hexdigest()], pa.array([chars], pa.int64())]
        return pa.record_batch(dict(zip(names, values, strict=True)))

    for batch in batches:
        for i, (formatted, lo, hi) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:4]), strict=True)):
            now = batch.column(0).slice(i, 1)
            if state is None or now != conv:
                if state is not None:
                    yield row()
                conv, state = now, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_turn(formatted)
            learned = unescape(_PLACEHOLDER.sub(r"\1", formatted[lo:hi]))
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(formatted)
    if state is not None:
        yield row()


def read_back(formatted: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """What a reader of the formatted turns finds, one row for each conversation.

    Parses every turn again and returns ``n_turns``, ``turns_sha256`` over role
    and text of all turns, ``loss_chars`` and ``loss_sha256`` over the text under
    the loss mask, and ``formatted_chars``. Turns without a number come first,
    and turns with equal numbers go in order of their role and text. Digests are updated turn by turn, so memory doesn't grow with
    the length of a conversation.
    """
    rows = (formatted.select(conv_col, "formatted", "loss_from", "loss_to", turn_col)
            .repartition(conv_col).sortWithinPartitions(conv_col, turn_col, "formatted"))
    kind = formatted.schema[conv_col].dataType.simpleString()
    out = map_batches(rows, _digest, f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return out.withColumnRenamed("conv", conv_col)
