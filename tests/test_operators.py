"""Tests for the generic DataFrame operators against brute-force reference results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from profilecast.operators import components
from profilecast.operators.intervals import (
    count_per_day,
    merge_intervals,
    build_value_history,
)
from profilecast.operators.ranking import with_rank, with_running_totals
from profilecast.operators.relational import salted_lookup_join
from profilecast.operators.relational import lookup_join
from profilecast.operators.sampling import stratified_sample


def days(first_day, last_day):
    return [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]


@pytest.fixture(scope="module")
def spans(spark):
    rng, rows = random.Random(3), []
    for _ in range(150):
        first_day = date(2025, 1, 1) + timedelta(rng.randrange(150))
        last_day = first_day + timedelta(rng.randrange(9))
        rows.append((rng.choice("aab"), rng.choice("xyz"), first_day, last_day))
    return spark.createDataFrame(
        rows, "key string, value string, first_day date, last_day date"
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_ranks_are_exact_for_any_key_distribution(spark, partitions):
    rng = random.Random(5)
    sparse_keys = {rng.getrandbits(rng.randrange(63)) for _ in range(500)}
    keys = {
        "dense": list(range(-20_000, 20_000, 7)),
        "sparse": [-(2**63), 2**63 - 1, *sparse_keys],
        "single": [0],
    }
    rows = [(group, key) for group, values in keys.items() for key in values]
    df = spark.createDataFrame(rows, "g string, k bigint").repartition(partitions)
    expected = [
        (g, k, rank)
        for g, values in keys.items()
        for rank, k in enumerate(sorted(values))
    ]
    assert sorted(with_rank(df, "k", ["g"]).collect()) == sorted(expected)


def test_merged_intervals_preserve_coverage_and_are_not_adjacent(spans):
    covered = {
        (r.key, day) for r in spans.collect() for day in days(r.first_day, r.last_day)
    }
    merged = merge_intervals(spans, ["key"]).collect()
    assert sorted(
        (key, day) for key, *bounds in merged for day in days(*bounds)
    ) == sorted(covered)
    assert not any((r.key, r.last_day + timedelta(1)) in covered for r in merged)


def test_intervals_are_counted_per_day(spans):
    expected = Counter((r.key, day) for r in spans.collect() for day in days(*r[2:]))
    assert {
        (key, day): n for key, day, n in count_per_day(spans, ["key"]).collect()
    } == expected


def test_value_history_merges_consecutive_days_with_same_values(spans):
    expected = defaultdict(set)
    for key, value, *bounds in spans.collect():
        for day in days(*bounds):
            expected[key, day].add(value)
    history = build_value_history(spans, "key", "value").collect()
    actual = [
        ((key, day), values)
        for key, *bounds, values in history
        for day in days(*bounds)
    ]
    assert sorted(actual) == sorted(
        (key_day, sorted(values)) for key_day, values in expected.items()
    )
    assert all(
        expected.get((key, last_day + timedelta(1))) != set(v)
        for key, _, last_day, v in history
    )


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    sizes = {"big": 20_001, "even": 200, "": 1, None: 101}
    strata = [name for name, n in sizes.items() for _ in range(n)]
    population_df = spark.createDataFrame(
        list(enumerate(strata)), "id bigint, stratum string"
    )

    def collect_sample(df, seed):
        return sorted(stratified_sample(df, "stratum", "id", 100, seed).collect())

    sample = collect_sample(population_df, 42)
    assert Counter(r.stratum for r in sample) == {
        k: math.ceil(n / 100) for k, n in sizes.items()
    }
    assert 70 < sum(r.id < 10_000 for r in sample) < 130
    assert collect_sample(population_df.repartition(5), 42) == sample
    assert collect_sample(population_df, 43) != sample


def test_connected_components_of_chain_and_star_across_partitions(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr(components, "_CHUNK_EDGES", 1)
    nodes = list(range(600))
    random.Random(9).shuffle(nodes)
    chain, leaves = nodes[:300], nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in leaves),
        (700, 700),
        (701, None),
    ]
    edges_df = spark.createDataFrame(edges + edges[:20], "a bigint, b bigint")
    expected = [
        (n, min(component))
        for component in (chain, [*leaves, 999])
        for n in sorted(component)[1:]
    ]
    assert sorted(
        components.connected_components(edges_df, "a", "b").collect()
    ) == sorted(expected)


def test_edges_sharing_a_node_are_merged_across_full_chunks(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    monkeypatch.setattr(components, "_CHUNK_EDGES", 1)
    edges_df = spark.createDataFrame([(9, 1), (9, 2), (9, 3)], "a int, b int")
    assert dict(components.connected_components(edges_df, "a", "b").collect()) == {
        2: 1,
        3: 1,
        9: 1,
    }


def test_component_id_is_smallest_node_in_code_point_order(spark):
    edges_df = spark.createDataFrame(
        [("🙂", "～"), ("b", ""), ("b", "a")], "a string, b string"
    )
    actual = components.connected_components(edges_df, "a", "b").collect()
    assert dict(actual) == {"🙂": "～", "a": "", "b": ""}


def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key").selectExpr(
        "sum(count)", "max(id)"
    )
    assert joined_df.collect() == [(20_000**2 + 40_000, 59_999)]
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_lookup_join_matches_left_join_and_distributes_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(900).selectExpr("id", "if(id < 600, 0, nullif(id, 700)) AS key")
    lookup_df = spark.range(800).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup_join(df, lookup_df, "key", spread_by="id")
    expected_df = df.join(lookup_df, "key", "left").select(joined_df.columns)
    assert sorted(joined_df.collect()) == sorted(expected_df.collect())
    key_partitions = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) == 8


def test_running_totals_accumulate_across_blocks_and_sections(spark):
    keys = [-(2**62), -1, 0, 5, 2**14, 2**39, 2**39 + 1, 2**62]
    rows = [(group, key, n) for group in "ab" for n, key in enumerate(keys)]
    df = spark.createDataFrame(rows, ["g", "key", "n"])
    totals = with_running_totals(df, "key", ["g"], ["n"]).collect()
    assert sorted(totals) == [(group, key, n * (n + 1) // 2) for group, key, n in rows]
