"""Test graph algorithms on edge cases such as long chains, cycles and high-degree nodes."""

import pytest
from pyspark.sql.functions import col, when

from ledgerlens.operators import network, patterns
from ledgerlens.operators.joins import SALT_COLUMN
from ledgerlens.scratch import stash
from ledgerlens.session import temporary_settings
from tests.support import assert_same_rows, make_ledger_df, physical_plan, collect_rows

EDGE_COLUMNS = "nameOrig nameDest step isFraud"


def test_long_chain_and_self_loop_each_form_one_fraud_ring(spark):
    chain = [(f"A{i:03}", f"A{i + 1:03}", 1, 1) for i in range(300)]
    rings = network.fraud_rings(
        make_ledger_df(spark, EDGE_COLUMNS, [*chain, ("B", "B", 1, 1)], amount=2.0)
    )
    assert_same_rows(
        rings.groupBy("ring_id", "ring_size", "ring_transfers", "ring_amount").count(),
        [("A000", 301, 300, 600.0, 301), ("B", 1, 1, 2.0, 1)],
    )


def test_trace_funds_follows_longer_path_with_earlier_arrival(spark):
    edges = [
        ("X", "B", 50, 1),
        ("X", "A", 1, 1),
        ("A", "B", 2, 0),
        ("B", "C", 10, 0),
        ("B", "D", 60, 0),
        ("C", "A", 10, None),
        ("C", "too early", 9, 0),
    ]
    assert_same_rows(
        network.trace_funds(make_ledger_df(spark, EDGE_COLUMNS, edges)),
        [("A", 1, 1, 2), ("B", 1, 2, 2), ("C", 3, 10, 1), ("D", 2, 60, 1)],
    )


def test_trace_funds_follows_long_chain_within_same_step(spark):
    chain = [(f"A{i}", f"A{i + 1}", 5, int(i == 0)) for i in range(20)]
    traced_df = network.trace_funds(make_ledger_df(spark, EDGE_COLUMNS, chain))
    assert_same_rows(traced_df, [(f"A{depth}", depth, 5, 1) for depth in range(1, 21)])


def test_risk_propagates_one_hop_per_iteration(spark):
    edges = [("A", "B", 1, 1), ("B", "A", 2, 0), ("B", "C", 3, 0), ("C", "C", 4, 0)]
    ledger = make_ledger_df(spark, EDGE_COLUMNS, edges)
    assert sorted(collect_rows(network.propagate_risk(ledger, iterations=1))) == [
        ("A", 1, 1, 0.5),
        ("B", 2, 0, 0.25),
        ("C", 1, 0, 0.0),
    ]
    with pytest.raises(ValueError, match="at least one"):
        network.propagate_risk(ledger, iterations=0)


@pytest.mark.parametrize("hub_share", [0, 1 / 3])
def test_edge_join_shuffles_vertices_but_not_edges(spark, hub_share):
    source = when(col("id") < 60_000 * hub_share, 0).otherwise(col("id"))
    edges = stash(
        spark.range(60_000).select(source.alias("source"), col("id").alias("target"))
    )
    vertices = spark.range(60_000).toDF("account")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with network.following(edges) as join_edges:
            joined = join_edges(vertices)
            assert len(joined.collect()) == 60_000
            final_plan = physical_plan(joined).split("\n+- == Initial Plan ==")[0]
    assert final_plan.count("ENSURE_REQUIREMENTS") == 1
    assert (SALT_COLUMN in final_plan) == bool(hub_share)


def test_trace_funds_materializes_only_frontier_per_hop(spark, monkeypatch):
    seed_edges = [("thief", f"E{i}", 1, 1) for i in range(50)]
    chain = [("E0", "A", 2, 0), ("A", "B", 3, 0), ("B", "E1", 4, 0)]
    written_tables = []

    def stash_spy(df):
        written_tables.append(stash(df))
        return written_tables[-1]

    monkeypatch.setattr(network, "stash", stash_spy)
    assert (
        network.trace_funds(
            make_ledger_df(spark, EDGE_COLUMNS, seed_edges + chain)
        ).count()
        == 52
    )
    assert [table.rows for table in written_tables] == [3, 50, 1, 1, 1, 1, 1, 0, 0]


def test_pass_through_accounts_exclude_empty_name(spark):
    transfers = [("A", ""), ("", "B"), ("A", "mule"), ("mule", "B")]
    ledger = make_ledger_df(spark, "nameOrig nameDest", transfers, step=1, amount=500.0)
    assert collect_rows(
        patterns.find_pass_through_accounts(ledger).select("account")
    ) == [("mule",)]
