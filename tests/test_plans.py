"""Physical plan properties that keep the jobs scalable."""

import re

import pytest

from cinescope.plans import  people


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_acting_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_of(people.actor_hits(spark, sf001), capsys)
    assert "In(category, [actor,actress])" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(people.actor_hits(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_keeps_k_rows_per_partition(spark, sf001, capsys):
    plan = plan_of(people.top_actors(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan


def test_counts_are_combined_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(people.generation_top_actors(spark, sf001), capsys)
    assert "partial_count" in plan


def test_title_lists_drop_repeats_while_credits_are_spread_by_title(spark, sf001, capsys):
    plan = plan_of(people.titles_per_person(spark, sf001), capsys)
    assert "hashpartitioning(tconst" in plan
    # A list holds each title id once, not in a pair with what orders it.
    assert "collect_list(tconst" in plan and "collect_list(struct" not in plan


def test_sorted_lists_keep_repeats_and_nulls(spark):
    from cinescope.operators.aggregates import collect_sorted
    rows = spark.createDataFrame([("a", "y"), ("a", None), ("a", "x"), ("a", "y"), ("b", None), (None, "z")], "k string, v string")
    assert {r.k: r.found for r in collect_sorted(rows, "k", "v", "found").collect()} == \
        {"a": [None, "x", "y", "y"], "b": [None], None: ["z"]}
