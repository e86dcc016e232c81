"""Personal data: strict patterns, and looser candidates that boosted trees judge.

Four strict rules find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find always stays. Personal data is also written in ways that
no strict rule covers, such as ``name (at) host (dot) org`` or a phone number
without its plus. High-recall generators propose all such spans, overlapping
ones too. Gradient-boosted trees score them by their format and the words
around them, and a threshold for each kind, calibrated on held-out candidates,
selects those that are added.

The trees learn from the corpus itself: a candidate that a strict rule confirms,
as it stands or in its usual spelling, is a positive example. Features leave out what only the strict rule checks
(checksums and exact separators), so the trees judge the loose forms alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import draw, map_batches
from txnrisk.session import reuse

KINDS = ["email", "ip", "card", "phone"]

#: Candidates of each kind that the trees are fitted on, about; all held-out ones calibrate them.
SAMPLE_CANDIDATES = 20_000
#: Share of the selected candidates that must be right, and how many of them must show it.
PRECISION = 0.95
LEAST_SHOWN = 20

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A match never begins inside a run of digits, since its start would have matched first.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPOKEN_EMAIL = re.compile(r"(?:\s?[(\[{]\s?at\s?[)\]}]\s?|@|\sat\s(?=[\w-]+\s(?:dot)\s))[\w-]+(?:(?:\s?[(\[{]\s?dot\s?[)\]}]\s?|\.|\sdot\s)[\w-]+)+", re.IGNORECASE)
_NUMBER = re.compile(r"\+?\(?[0-9][0-9\x20().\-/]*[0-9]")
_HINTS = [re.compile(p, re.IGNORECASE) for p in (
    r"mail|contact|write|@", r"\bip\b|host|server|addr", r"card|visa|iban|pay|account", r"tel|phone|call|mobile|fax|\+", r"version|licen[sc]e|v\.|page|isbn|no\.|#|\$|€")]
CONTEXT = 24

_AT = re.compile(r"\s?[(\[{]\s?at\s?[)\]}]\s?|\sat\s", re.IGNORECASE)
_DOT = re.compile(r"\s?[(\[{]\s?dot\s?[)\]}]\s?|\sdot\s", re.IGNORECASE)
_CALLED = re.compile(r"\b(?:tele)?(?:phone|tel|call|mobile|fax)\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """What the strict rules find, as (kind, start, end), by kind and then start."""
    found, done = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            before = text[done : m.start()]
            start = done + len(before.rstrip(_LOCAL))
            if start < m.start():
                found.append(("email", start, m.end()))
                done = m.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Everything that might be personal data; kinds overlap."""
    for m in _SPOKEN_EMAIL.finditer(text):
        start = len(text[: m.start()].rstrip(_LOCAL)) if m.start() < 64 else m.start() - 64 + len(text[m.start() - 64 : m.start()].rstrip(_LOCAL))
        if start < m.start():
            yield "email", start, m.end()
    for m in _NUMBER.finditer(text):
        n = len(_digits(m.group()))
        if m.group().count(".") == 3 and n <= 12:
            yield "ip", *m.span()
        if 12 <= n <= 19:
            yield "card", *m.span()
        if 7 <= n <= 15:
            yield "phone", *m.span()


def confirmed(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a strict rule finds the span once it is spelled as usual.

    Many plain numbers are as long as a phone number, so a missing plus is added
    only after a word such as "phone".
    """
    span = text[start:end]
    if kind == "email":
        span = _DOT.sub(".", _AT.sub("@", span))
    elif kind == "phone" and _CALLED.search(text, max(0, start - CONTEXT), start):
        span = "+" + re.sub(r"[^0-9]", "", span)
    else:
        return False
    return (kind, 0, len(span)) in strict_spans(span)


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span and hints in the text around it."""
    span, around = text[start:end], text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT // 2]
    groups = re.findall(r"[0-9]+", span)
    digits = sum(map(len, groups))
    return [float(KINDS.index(kind)), float(len(span)), float(digits), digits / len(span), float(len(groups)), float(max(map(len, groups), default=0)),
            float(min(map(len, groups), default=0)), float(span.count(".")), float(span.count(" ") + span.count("-")), float("(" in span),
            float(start == 0 or not text[start - 1].isalnum()), float(end == len(text) or not text[end].isalnum()),
            *(float(bool(hint.search(around))) for hint in _HINTS)]


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_CANDIDATE = pa.struct([*_SPAN, ("found", pa.bool_()), ("label", pa.float64()), ("features", pa.list_(pa.float64()))])
_SPAN_SQL = "struct<kind:string,start:bigint,end:bigint>"
_DIGIT = re.compile(r"[0-9@]|[(\[{ ]at[)\]} ]", re.IGNORECASE)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        strict, loose = [], []
        for text in batch.column(1).to_pylist():
            text, own, others = text or "", [], []
            if _DIGIT.search(text):
                own = strict_spans(text)
                sure = set(own)
                for kind, start, end in loose_spans(text):
                    found = (kind, start, end) in sure
                    others.append({"kind": kind, "start": start, "end": end, "found": found, "label": float(found or confirmed(text, kind, start, end)),
                                   "features": features(text, kind, start, end)})
            strict.append([{"kind": k, "start": s, "end": e} for k, s, e in own])
            loose.append(others)
        yield pa.record_batch({"id": batch.column(0), "strict": pa.array(strict, pa.list_(_SPAN)), "loose": pa.array(loose, pa.list_(_CANDIDATE))})


def _thresholds(scored: DataFrame) -> dict[str, float]:
    """For each kind, the lowest probability from which on enough held-out candidates are right."""
    bins = scored.groupBy("kind", F.round("p", 3).alias("p")).agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).collect()
    lowest = {}
    for kind in KINDS:
        right = n = 0
        for row in sorted((b for b in bins if b.kind == kind), key=lambda b: -b.p):
            right, n = right + row.right, n + row.n
            if n >= LEAST_SHOWN and right >= PRECISION * n:
                lowest[kind] = row.p
    return lowest


def _select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the best of the selected candidates that overlap nothing found so far."""
    for batch in batches:
        added = []
        for strict, loose in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            taken, new = [(s["start"], s["end"]) for s in strict], []
            for c in sorted(loose or [], key=lambda c: (-c["p"], c["start"], -c["end"], c["kind"])):
                if all(c["end"] <= a or b <= c["start"] for a, b in taken):
                    taken.append((c["start"], c["end"]))
                    new.append({k: c[k] for k in ("kind", "start", "end")})
            added.append(new)
        yield pa.record_batch({"row": batch.column(0), "added": pa.array(added, pa.list_(_SPAN))})


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_CANDIDATES) -> DataFrame:
    """``id_col``, the spans ``strict`` and the spans ``added`` for every document.

    Spans are (``kind``, ``start``, ``end``) in code points, the end exclusive,
    sorted by kind and start. A null text has none. If the corpus shows no
    confirmed or no unconfirmed candidate, or never reaches the precision asked
    for, nothing is added. Repeated rows give repeated results. Columns other
    than the two named ones are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    scanned = map_batches(docs.select(id_col, text_col), _scan,
                          f"id {kind}, strict array<{_SPAN_SQL}>, loose array<struct<kind:string,start:bigint,end:bigint,found:boolean,label:double,features:array<double>>>")
    scanned = reuse(scanned.withColumn("row", F.monotonically_increasing_id()))
    candidates = scanned.select("row", F.explode("loose").alias("c")).select("row", "c.kind", "c.start", "c.end", "c.found", "c.label", array_to_vector("c.features").alias("features"))
    candidates = candidates.withColumn("held_out", F.pmod(F.xxhash64("row"), F.lit(4)) == 0)
    sizes = {r.kind: r.n for r in candidates.where("not held_out").groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.coalesce(*[F.when(F.col("kind") == k, F.lit(min(1.0, sample / n))) for k, n in sizes.items()], F.lit(0.0))
    learnt = reuse(candidates.where(~F.col("held_out") & (draw(7, "row", "start", "end", "kind") < share)))
    none = scanned.select(F.col("id").alias(id_col), "strict", F.array().cast(f"array<{_SPAN_SQL}>").alias("added"))
    if learnt.select("label").distinct().count() < 2:
        return none
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=3, featuresCol="features", labelCol="label").fit(learnt)
    score = lambda df: model.transform(df).withColumn("p", vector_to_array("probability")[1])
    lowest = _thresholds(score(candidates.where("held_out")))
    if not lowest:
        return none
    # What the strict rules found is in already; what is left is added if its kind's threshold lets it pass.
    least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(p)) for k, p in lowest.items()], F.lit(2.0))
    passed = score(candidates.where("not found")).where(F.round("p", 3) >= least).groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "p")).alias("loose"))
    added = map_batches(scanned.join(passed.withColumnRenamed("loose", "passed"), "row").select("row", "strict", "passed"), _select, f"row long, added array<{_SPAN_SQL}>")
    return scanned.join(added, "row", "left").select(F.col("id").alias(id_col), "strict", F.coalesce("added", F.array().cast(f"array<{_SPAN_SQL}>")).alias("added"))
