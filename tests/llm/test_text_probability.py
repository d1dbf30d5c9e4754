import math
from collections import Counter

import numpy as np
import pytest

from cinescope.llm import attention, contexts, text_probability

SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def made_up_texts():
    """Made-up texts in two vocabularies, so that the words before tell which words follow; and odd ones."""
    pick = np.random.default_rng(4)
    kinds = [["the", "house", "stands", "near", "water"], ["der", "Baum", "steht", "am", "Ufer"]]
    rows = [(i, " ".join(pick.choice(kinds[i % 2], 60)), "x") for i in range(120)]
    return rows + [(200, None, "x"), (201, "", None), (202, " \t\n", "x"), (203, "unseen words é 中", "x"), (203, "the THE", "x"),
                   (204, "the water " * 40_000, "x"), (None, "the house", "x")]


@pytest.fixture(scope="module")
def scored(spark, made_up_texts):
    return scores(spark, made_up_texts)


def scores(spark, made_up_texts):
    frame = spark.createDataFrame(made_up_texts, SCHEMA)
    rows = text_probability.text_probabilities(frame, frame["doc_id"] < 100, text_probability.default_ranks()).collect()
    return sorted(rows, key=lambda r: (str(r.doc_id), r.n_tokens, r.n_known))


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()


def test_counts_and_base_equal_direct_sums(scored, made_up_texts):
    learned = Counter(word for i, text, _ in made_up_texts if i is not None and i < 100 for word in [*lowered(text), "\n"])
    total, different = sum(learned.values()), len(learned)
    want = []
    for i, text, _ in made_up_texts:
        counts = [learned[word] for word in [*lowered(text), "\n"]]
        base = sum(math.log10((c + 1) / (total + different + 1)) for c in counts)
        want.append((str(i), len(counts), sum(c > 0 for c in counts), total, base))
    for row, (i, tokens, known, total, base) in zip(scored, sorted(want), strict=True):
        assert (str(row.doc_id), row.n_tokens, row.n_known, row.train_tokens) == (i, tokens, known, total)
        assert row.base_score == pytest.approx(base)


def test_context_makes_held_out_texts_more_probable(scored):
    held_out = [r for r in scored if r.doc_id is not None and 100 <= r.doc_id < 200]
    assert all(r.score < 0 for r in scored) and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_rare_words_are_scored_like_common_ones(spark, made_up_texts, monkeypatch, scored):
    monkeypatch.setattr(text_probability, "COMMON", 3)
    again = scores(spark, made_up_texts)
    for one, other in zip(scored, again, strict=True):
        assert tuple(one)[:4] == tuple(other)[:4] and one.base_score == pytest.approx(other.base_score)
        assert one.score == pytest.approx(other.score, rel=1e-3)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    rows = text_probability.text_probabilities(frame, frame["doc_id"] < 0, text_probability.default_ranks()).collect()
    assert all(r.n_known == r.train_tokens == 0 and -100 < r.score < 0 for r in rows) and len(rows) == 2
    assert text_probability.text_probabilities(frame.limit(0), frame["doc_id"] < 0, text_probability.default_ranks()).collect() == []


def test_every_training_word_counts(spark):
    """A phrase at the end of one long made-up text is learned as well as one at its beginning."""
    filler = " ".join(str(i) for i in range(3000))
    for training in (f"zebra violin {filler}", f"{filler} zebra violin"):
        frame = spark.createDataFrame([(1, training), (2, "zebra violin"), (3, "violin zebra")], "doc_id long, text string")
        found = {r.doc_id: r for r in text_probability.text_probabilities(frame, frame["doc_id"] == 1, text_probability.default_ranks()).collect()}
        assert found[2].score > found[3].score + 0.5


def test_probabilities_of_all_ids_add_up_to_one():
    pick = np.random.default_rng(2)
    numbers = contexts.Numbers(np.bincount(pick.integers(0, 50, 900), minlength=300), 299)
    counts = np.zeros(16 * contexts.ROWS, np.int64)
    for _, cells in numbers.cells(np.append(299, pick.integers(0, 50, 5000))):
        np.add.at(counts, cells, 1)
    model = contexts.ContextModel(numbers)
    for first, last in zip(contexts.STARTS[:-1], contexts.STARTS[1:]):
        share, model.left[first:last] = contexts.shares(counts[16 * first:16 * last].reshape(-1, 16), first)
        model.share[16 * first:16 * last] = share.ravel()
    numbers.number = np.arange(1 << 16)
    ids = np.array([[3, 7, i] for i in range(1 << 16)]).ravel()
    assert np.sum(10.0 ** model.log10(ids)[1::3]) == pytest.approx(1, abs=1e-4)


def test_slopes_equal_differences():
    pick = np.random.default_rng(0)
    weights = {name: w + pick.normal(0, 0.1, w.shape) for name, w in attention.new_weights(np.ones(attention.CLUSTERS * attention.MEMBERS)).items()}
    windows = pick.integers(0, attention.OWN, (3, 20))
    _, slopes = attention.gradients(weights, windows)
    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights[name][place] += 1e-4
        above = attention.gradients(weights, windows)[0]
        weights[name][place] -= 2e-4
        below = attention.gradients(weights, windows)[0]
        weights[name][place] += 1e-4
        assert slope[place] == pytest.approx((above - below) / 2e-4, rel=0.02)


def test_windows_do_not_see_other_texts():
    pick = np.random.default_rng(1)
    weights = attention.new_weights(np.ones(attention.CLUSTERS * attention.MEMBERS))
    weights["member"] += pick.normal(0, 0.3, weights["member"].shape).astype(np.float32)
    scorer, codes = attention.Scorer(weights), pick.integers(0, attention.OWN, 90)
    begins = np.repeat([0, 37], [37, 53])
    together = scorer.log10(codes, np.roll(codes, -1), begins)
    alone = scorer.log10(codes[37:], np.roll(codes, -1)[37:], np.zeros(53, int))
    # Windows begin elsewhere, so only texts shorter than a window score exactly alike.
    assert together[37:48] == pytest.approx(alone[:11], rel=1e-4)
