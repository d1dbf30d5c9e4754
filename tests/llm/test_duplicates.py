import random
import re
from itertools import combinations

import pytest

from cinescope.llm import near_duplicates
from cinescope.llm.exact_duplicates import EXACT_DUPLICATES_SQL, DigestIndex, document_copies
from cinescope.llm.near_duplicates import near_duplicate_components, without_near_duplicates
from cinescope.session import scratch_location
from tests.conftest import assert_same_rows

SCHEMA = "doc_id long, text string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, threshold):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = {i: shingles(text, size) for i, text in rows}
    for a, b in combinations(sorted(parent), 2):
        both = len(sets[a] & sets[b])
        if both and both >= threshold * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i, _ in rows}


@pytest.fixture(scope="module")
def edited_copies():
    """Made-up documents: families of copies with more and more words replaced, and odd texts."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "One  TWO"), (5, "one"), (6, "É é")]
    for family in range(12):
        words = pick.choices(vocabulary, k=pick.choice([8, 60, 400]))
        for copy in range(12):
            changed = list(words)
            for _ in range(copy // 3):
                changed[pick.randrange(len(words))] = pick.choice(vocabulary)
            rows.append((100 + family * 20 + copy, " ".join(changed)))
    pick.shuffle(rows)
    return rows


def test_components_equal_brute_force(spark, edited_copies):
    found = near_duplicate_components(spark.createDataFrame(edited_copies, SCHEMA), shingle_words=4).collect()
    want = brute_force(edited_copies, 4, 0.8)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_copies_far_from_the_leader_are_not_all_compared(spark, monkeypatch):
    """A made-up text in ten editions; a quarter of the copies are linked only with copies of their own edition."""
    compared = []
    confirm = near_duplicates._confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirm(pairs, *args)

    def copy(number):
        words = [f"word{i}" for i in range(150)]
        words[5 + 10 * (number % 10)], words[-1] = "edition", f"copy{number}"
        if number % 4 == 0:
            words[115] = words[125] = words[135] = f"changed{number}"
        return " ".join(words)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    rows = [(number, copy(number)) for number in range(800)]
    found = near_duplicate_components(spark.createDataFrame(rows, SCHEMA), shingle_words=4).collect()
    assert len(found) == len(rows)
    assert {row.component_id for row in found} == {0}
    assert sum(compared) < 40 * len(rows)


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    rows = [(1, text, "x"), (1, text, "x"), (2, text, None), (2, "quite another text", "y"), (None, text, "z"), (7, None, "e")]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA + ", component string")).collect()
    assert sorted((str(r.doc_id), r.text, r.component) for r in kept) == \
        [("2", "quite another text", "y"), ("7", None, "e"), ("None", text, "z")]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_components(nothing).collect() == []
    assert DigestIndex(spark, scratch_location(spark, "index"), 2).add(nothing).collect() == []


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_exact_copies_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = EXACT_DUPLICATES_SQL.replace("FROM documents", f"FROM '{folder}/documents.parquet'")
    assert_same_rows(document_copies(spark, folder), folder, want)


def test_similar_locations_are_different_indexes(spark):
    location = scratch_location(spark, "index")
    rows = spark.createDataFrame([(1, "a")], SCHEMA)
    assert DigestIndex(spark, f"{location}/a-b", 2).add(rows).first().kept
    assert DigestIndex(spark, f"{location}/a_b", 2).add(rows.withColumn("doc_id", rows.doc_id + 1)).first().kept


def test_index_knows_earlier_batches(spark):
    location = scratch_location(spark, "index")
    DigestIndex(spark, location, 4).add(spark.createDataFrame([(5, "a b"), (6, "a  b"), (7, None)], SCHEMA)).collect()
    index = DigestIndex(spark, location, 4)
    second = {r.doc_id: (r.keep_id, r.kept, r.group_size) for r in index.add(
        spark.createDataFrame([(1, "ab"), (2, "new"), (3, ""), (2, "new")], SCHEMA)).collect()}
    assert second == {1: (6, False, 1), 2: (2, True, 2), 3: (7, False, 1)}
    assert index.known().count() == 3
