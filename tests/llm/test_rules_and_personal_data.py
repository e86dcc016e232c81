from __future__ import annotations

import re
from collections import Counter

from tests.llm.corpus import documents, texts
from txnrisk.llm.personal_data import KINDS, find_personal_data, strict_spans
from txnrisk.llm.quality_rules import POLICIES, ablation, fails, rule_ledger

WORD = r"[^\x20\x09-\x0D]+"


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measurements(spark):
    rows = [*texts(), "same\nsame\n\n \nsame \nother", "a b c d e a b c d e", "#\n#"]
    got = rule_ledger(documents(spark, rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: measures(t) for i, t in enumerate(rows)}


def test_policies_and_ablation_read_only_the_ledger(spark):
    ledger = rule_ledger(documents(spark, ["one two", "word " * 40, " ".join(f"w{i}" for i in range(30)), "# " * 5]))
    assert {r[0] for r in ledger.where(fails("base-1")).collect()} == {0, 1, 3}
    found = {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger, "strict-1").collect()}
    assert set(found) == set(POLICIES["strict-1"])
    assert found["short"] == (2, 1)
    assert found["repetitive"] == (1, 1)
    assert all(r.n_failed == 0 for r in ablation(ledger.limit(0), "strict-1").collect())


#: Made-up personal data and things that only look like it.
SAMPLES = ["write to a.b+c@mail-1.example.com, or x@y", "@@a@b.c.d@e.f", "10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8", "0" * 5000 + ".1.1.1",
           "4111 1111 1111 1111", "4111-1111-1111-1112", "1" * 3000, "+1 (555) 010-9999. +12", "++49 30 1234567", "version 1.2.3", "ü 4111111111111111é+4930123456"]

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def valid(kind: str, match: str) -> bool:
        digits = [int(d) for d in re.sub("[^0-9]", "", match)]
        if kind == "card":
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in match.split(".")), "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, *m.span()) for kind in KINDS for m in re.finditer(PATTERNS[kind], text) if valid(kind, m.group())]


def test_strict_spans_equal_plain_patterns():
    for text in SAMPLES:
        assert strict_spans(text) == plain_spans(text), text[:40]


def test_loose_forms_are_added_where_the_corpus_teaches_them(spark):
    """Made-up addresses; one is spelled out, which no strict rule finds."""
    rows = [f"please write to user{i}@mail{i % 5}.example.com about item {1000000 + i} today" for i in range(200)]
    rows += ["please write to user7 (at) mail2 (dot) example (dot) com about it", None, "", "nothing here"]
    got = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert all([(s.kind, s.start, s.end) for s in got[i].strict] == plain_spans(t or "") for i, t in enumerate(rows))
    spelled = rows[200]
    assert [spelled[s.start : s.end] for s in got[200].added] == ["user7 (at) mail2 (dot) example (dot) com"]
    assert not any(got[i].added for i in range(len(rows)) if i != 200)


def test_loose_forms_are_added_where_they_are_as_frequent_as_plain_ones(spark):
    """Made-up addresses and phone numbers."""
    forms = ["write to user{0}@mail.example.com about order {1}", "write to user{0} (at) mail (dot) example (dot) com about order {1}",
             "phone +49 30 55{1} or write", "phone 49 30 55{1} or write"]
    rows = [forms[i % 4].format(i, 100000 + i) for i in range(800)]
    got = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    assert all([rows[i][s.start : s.end] for s in got[i].added] == [f"user{i} (at) mail (dot) example (dot) com"] for i in range(1, 800, 4))
    assert all([rows[i][s.start : s.end] for s in got[i].added] == [f"49 30 55{100000 + i}"] for i in range(3, 800, 4))
    assert not any(got[i].added for i in range(0, 800, 2))


def test_a_kind_that_is_rare_among_candidates_is_learnt_too(spark):
    """Made-up addresses among many plain numbers."""
    rows = [f"lot {' '.join(f'{1000000 + 97 * i + j};' for j in range(50))}" for i in range(400)]
    rows += [f"write to user{i} (at) mail (dot) example (dot) com about it" for i in range(200)]
    found = find_personal_data(documents(spark, rows), sample=400).where("size(added) = 1").collect()
    assert {r.doc_id for r in found} == set(range(400, 600))
