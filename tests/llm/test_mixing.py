import pytest

from cinescope.llm.mixing import document_mix, mix_sources, repeated, source_targets


def shared_out(sizes, weights, share, most):
    """Targets found by handing out the excess again and again."""
    total, limits, full = share * sum(sizes), [most * s for s in sizes], set()
    while True:
        free = [i for i in range(len(sizes)) if i not in full]
        left = total - sum(limits[i] for i in full)
        level = left / sum(weights[i % len(weights)] for i in free) if free else 0
        over = {i for i in free if level * weights[i % len(weights)] > limits[i]}
        if not over:
            return [limits[i] if i in full else level * weights[i % len(weights)] for i in range(len(sizes))]
        full |= over


@pytest.mark.parametrize("sizes", [[10, 20, 30, 40], [1000, 1, 1, 1, 500, 0], [7]])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, [5, 2, 1], 1.5, 2.0).collect()}
    want = shared_out(sizes, [5, 2, 1], 1.5, 2.0)
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(want)


def test_mix_meets_targets_and_repeats(spark, sf001):
    rows = document_mix(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, document_mix(spark, sf001).collect()))
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.03)


def test_odd_rows(spark):
    rows = [(1, "a b", None, 5), (1, "a b", None, 5), (2, None, "x", 5), (None, "", "x", 5), (3, "c", "y", 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    mixed = mix_sources(frame, [1.0])
    assert mixed.count() == 5 and {r.source_size for r in mixed.filter("source IS NULL").collect()} == {4}
    assert repeated(mixed).filter("copies IS NULL").count() == 0
    assert mix_sources(frame.limit(0), [1.0]).collect() == []
