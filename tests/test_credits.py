import json
import unicodedata

import pytest

from cinescope.operators.graph import group_suggestions
from cinescope.plans import  ingest


@pytest.mark.parametrize("hub_degree", [0, 2, 5, 1000])
def test_suggestions_do_not_depend_on_who_counts_as_a_hub(spark, hub_degree):
    casts = {g: {(g * g + i * (g % 4 + 1)) % 17 for i in range(g % 5 + 1)} for g in range(24)}
    want = {}
    linked = {(a, b) for c in casts.values() for a in c for b in c if a != b}
    for g, cast in casts.items():
        score = {q: sum((m, q) in linked for m in cast) for q in range(17) if q not in cast}
        best = sorted((q for q in score if score[q]), key=lambda q: (-score[q], q))[:3]
        want |= {(g, rank): (q, score[q]) for rank, q in enumerate(best, 1)}
    frame = spark.createDataFrame([(g, m) for g, c in casts.items() for m in c], "g long, m long")
    found = group_suggestions(frame.withColumnsRenamed({"g": "cast", "m": "person"}), "cast", "person", 3, hub_degree).collect()
    assert {(r.cast, r["rank"]): (r.suggestion, r.links) for r in found} == want


def test_dump_changes(spark):
    new = [("a", "x", None), ("b", "x", "y"), ("b", "x", "y"), ("c", None, "y"), ("d", "X", "y")]
    old = [("a", "x", None), ("c", "", "z"), ("d", "x", "y"), ("e", "x", "y")]
    schema = "id string, one string, two string"
    newer, earlier = spark.createDataFrame(new, schema), spark.createDataFrame(old, schema)
    rows = {r.id: (r.change, r.changed_columns) for r in ingest.dump_changes(newer, earlier, "id").collect()}
    assert rows == {"b": ("added", None), "c": ("changed", ["one", "two"]), "d": ("changed", ["one"]), "e": ("removed", None)}
    assert ingest.dump_changes(newer, newer, "id").collect() == []
