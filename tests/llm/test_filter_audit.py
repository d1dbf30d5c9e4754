from itertools import permutations

import pytest

from cinescope.llm import filter_audit
from tests.conftest import assert_same_rows

SCHEMA = "doc_id long, source string, text string, part string"


def failures(rows):
    """Letters that each row fails, compared text by text."""
    for doc_id, source, text, _ in rows:
        text = text or ""
        words = text.split()
        yield source or "", "".join(letter for letter, fails in [
            ("A", len(words) < 3), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)), ("D", "#" in text),
            ("E", doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, _, t, _ in rows))] if fails)


def effects(rows):
    found = {}
    failed = list(failures(rows))
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, _ in failed}:
            for step, letter in enumerate(order, 1):
                own = [f for p, f in failed if p == part]
                left = [f for f in own if not set(f) & set(order[:step - 1])]
                found[part, order, step] = (
                    sum(letter not in f for f in left), sum(letter in f for f in left),
                    sum(letter in f for f in own) - sum(letter in f for f in left), own.count(letter))
    return found


def test_effects_equal_brute_force(spark):
    long_text = "word and other words " * 40_000
    rows = [(1, "x", "one two three four", "p"), (2, "x", "one two three four", "p"), (3, None, "one two three four", "q"),
            (2, "x", "one two three four", "p"), (4, "", None, "p"), (5, "", "", None), (None, "x", "", "p"), (6, "x", "a a a a a #", "p"),
            (7, "x", "LOUD words here now", "p"), (8, "x", long_text, "p"), (9, None, long_text, "p"), (0, "x", "a a a a a #", "p")]
    frame = spark.createDataFrame(rows, SCHEMA)
    combinations = filter_audit.failure_combinations(frame, filter_audit.text_filters(least_words=3, marks="#"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:7] for r in filter_audit.order_effects(combinations, "ABCDE", []).collect()}
    assert got == effects(rows)


def test_labels_that_repeat_count_once(spark):
    frame = spark.createDataFrame([(1, "x", "few", ""), (2, "x", "few words", "")], SCHEMA)
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    combinations = filter_audit.failure_combinations(frame, {"A": filter_audit.text_filters()["A"]}, labels,
                                                     {"good": filter_audit.F.col("quality") == 1})
    rows = filter_audit.order_effects(combinations, "AB", ["good"]).collect()
    assert {(r.filter_order, r.step): (r.removed, r.good_lost, r.shapley) for r in rows} == {
        ("AB", 1): (2, 1, 4), ("AB", 2): (0, 0, 0), ("BA", 1): (0, 0, 0), ("BA", 2): (2, 1, 4)}


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    combinations = filter_audit.failure_combinations(nothing, filter_audit.text_filters())
    assert filter_audit.order_effects(combinations, "ABCDE", []).collect() == []


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_document_effects_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(filter_audit.document_filter_effects(spark, folder), folder, filter_audit.ORDER_EFFECTS_SQL)
