"""Test the flow allocation against brute force and document sampling against its targets."""

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.source_flow import compute_capped_targets, allocate_words
from sensorlake.llm.source_mixing import mix_sources, pack_slices, plan_mix
from tests.llm.corpus import collect_by_id, make_df, make_text, with_clashing_columns

SINGLE_SOURCE_SCHEMA = "doc_id long, text string, source string"
PATTERNS = st.sampled_from([("a",), ("b",), ("c",), ("a", "b"), ("b", "c")])


def test_excess_from_capped_sources_is_redistributed_by_weight():
    targets = compute_capped_targets(
        {"a": 1, "b": 2, "c": 3, None: 4},
        {"a": 90, "b": 90, "c": 36, None: 10, "d": 5},
        100,
    )
    assert targets == {"a": 18, "b": 36, "c": 36, None: 10, "d": 0}


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(PATTERNS, st.integers(1, 2), max_size=3),
    st.tuples(*[st.integers(0, 4)] * 3),
)
def test_allocation_is_min_cost_max_flow(sizes, quota_values):
    quotas = dict(zip("abc", quota_values))

    def score_flow(flow):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), word_count in flow.items():
            outflow[pattern] += word_count
            inflow[source] += word_count
        if any(outflow[p] > 3 * sizes[p] for p in sizes) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return outflow.total(), -sum(
            (word_index // sizes[p] + 1) ** 2
            for p in outflow
            for word_index in range(outflow[p])
        )

    edges = [(pattern, source) for pattern in sizes for source in pattern]
    flows = (
        dict(zip(edges, word_counts))
        for word_counts in product(*(range(quotas[source] + 1) for _, source in edges))
    )
    assert score_flow(allocate_words(sizes, quotas, 3)) == max(map(score_flow, flows))


def test_each_source_is_within_half_a_document_of_target(spark):
    sources = ["big"] * 14 + ["mid"] * 4 + ["small", None]
    docs_df = make_df(
        spark,
        [(n, make_text(5 + n % 31, n), sources[n % 20]) for n in range(400)],
        SINGLE_SOURCE_SCHEMA,
    )
    weights = {"big": 1, "mid": 2, "small": 5, None: 0.5}
    plan = collect_by_id(plan_mix(docs_df, weights))
    sampled_words = Counter()
    for row in plan.values():
        sampled_words[row.uses[0][:3]] += row.size * row.copies
    assert sum(target for _, _, target in sampled_words) == pytest.approx(
        sum(row.size for row in plan.values())
    )
    assert all(
        abs(word_count - target) <= 18
        for (_, _, target), word_count in sampled_words.items()
    )
    copies = {(row.uses[0].source, row.copies) for row in plan.values()}
    assert copies == {
        ("big", 0),
        ("big", 1),
        ("mid", 2),
        ("mid", 3),
        ("small", 3),
        (None, 2),
        (None, 3),
    }
    assert (
        collect_by_id(plan_mix(docs_df.repartition(5), weights))
        == plan
        != collect_by_id(plan_mix(docs_df, weights, seed=1))
    )


@given(st.lists(st.integers(0, 9), max_size=8), st.sets(st.integers(0, 40), max_size=3))
def test_packed_slices_have_no_gaps_or_overlaps(sizes, cut_points):
    spans = zip(pack_slices(sizes, cut_points), sizes)
    positions = [pos for start, size in spans for pos in range(start, start + size)]
    assert sorted(positions) == list(range(sum(sizes)))


def test_short_documents_fill_budget_when_long_ones_would_exceed_it(spark):
    sizes = [1000] * 10 + [10] * 100
    docs_df = make_df(
        spark,
        [(n, make_text(size, n), "a") for n, size in enumerate(sizes)],
        SINGLE_SOURCE_SCHEMA,
    )
    plan = plan_mix(docs_df, {"a": 1}, budget=0.32).collect()
    assert sum(row.size * row.copies for row in plan) == 3520


def test_multi_source_documents_are_allocated_to_avoid_upsampling(spark):
    sources = [["web"], ["web"], ["web", "news", "web"], ["news"]]
    docs_df = make_df(
        spark,
        [(n, make_text(10, n), sources[n % 4]) for n in range(40)],
        "doc_id long, text string, source array<string>",
    )
    plan = collect_by_id(plan_mix(docs_df, {"web": 1, "news": 1}))
    assert {row.copies for row in plan.values()} == {1}
    assert [tuple(allocation) for allocation in plan[2].uses] == [
        ("news", 200, 200.0, 1),
        ("web", 300, 200.0, 0),
    ]


def test_mix_upsamples_whole_rows_and_handles_edge_cases(spark):
    rows = [
        (1, make_text(30_000, 1), "a"),
        (2, "x y", "b"),
        (2, "x y", "b"),
        (3, None, "b"),
        (4, "", "c"),
        (None, "z", "b"),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows, SINGLE_SOURCE_SCHEMA))
    mixed_df = mix_sources(docs_df, {"a": 1, "b": 1, "c": 1})
    assert mixed_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.copies) for row in mixed_df.collect()) == {
        (1, "copies"): 1,
        (2, "copies"): 3,
        (3, "copies"): 3,
    }
    assert mix_sources(make_df(spark, [], SINGLE_SOURCE_SCHEMA), {}).collect() == []
    with pytest.raises(ValueError):
        plan_mix(docs_df, {}, most_patterns=2)
