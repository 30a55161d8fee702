"""Periods, alerts, suggestions and reasons against plain versions on small made-up rows."""

from __future__ import annotations

import random

import pytest

from builders import addr, record, registry, tax, ts
from clinimap.operators import audit, corrections
from clinimap.operators.directory import  search_text
from clinimap.operators.registry import current_records, primary_specialty_cohort
from clinimap.operators.staging import stage_addresses


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_term(spark):
    draw = random.Random(6)
    word = lambda low, high: "".join(draw.choices("abcé😀 ", k=draw.randint(low, high)))
    terms = {word(1, 9): draw.randint(1, 3) for _ in range(300)} | {"anna marie smithson-taylor": 1, "anna marie smithson-tailor": 2}
    texts = {word(1, 9) for _ in range(80)} | {"ana marie smithson-taylor", "anna marie smithson-tayl", "annamariesmithson-taylor", "xyz" * 120}
    found = corrections.suggest_terms(spark.createDataFrame([(t,) for t in texts], "text string"),
                                      spark.createDataFrame(list(terms.items()), "term string, rows long"))
    want = {}
    for text in texts:
        near = [(edit_distance(text, term), -rows, term.encode()) for term, rows in terms.items()]
        best = min((x for x in near if x[0] <= (0 if len(text) <= 2 else 1 if len(text) <= 5 else 2)), default=None)
        want[text] = (best[2].decode(), best[0]) if best else (None, None)
    assert {r.text: (r.suggestion, r.edits) for r in found.collect()} == want


def _history(draw) -> list[tuple]:
    """Made-up providers that move, change and return; the last row is a copy."""
    rows = [record(str(n), last=draw.choice("AB"), addresses=draw.choice([None, [addr(draw.choice(["1 A St", " 1 A St", "2 B St"]))], [addr(purpose="MAILING")]]),
                   taxonomies=draw.choice([[tax(primary=None)], [tax("X", None), tax()]]), extracted=ts(month))
            for n in range(12) for month in range(1, 9) if draw.random() < 0.7]
    return rows + rows[:1]


def test_reasons_why_providers_cannot_be_found(spark):
    here = [addr()]
    rows = {"fine": ([tax()], here), "other": ([tax("X")], here), "code_spelling": ([tax(" 2084n0400x ")], here), "not_primary": ([tax(primary=None)], here),
            "no_location": ([tax()], [addr(purpose="MAILING")]), "nothing": ([tax()], None), "unclear_state": ([tax()], [addr(state="Mass."), addr("2 St", state="NY")]),
            "out_of_area": ([tax()], [addr(state="ny")]), "no_coordinates": ([tax()], [addr(lat=None), addr("3 St", state="NY")])}
    current = current_records(registry(spark, [record(name, taxonomies=t, addresses=a) for name, (t, a) in rows.items()]))
    found = {r.number: r.reason for r in audit.unfindable_providers(current, stage_addresses(primary_specialty_cohort(current))).collect()}
    assert found == {name: name for name in rows if "_" in name} | {"nothing": "no_location"}
