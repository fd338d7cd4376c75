"""Graph algorithms on the transfer network, where accounts are nodes and transfers are edges.

Every loop checkpoints its state to shared storage, so losing an executor recomputes one iteration
rather than all of them. Hub accounts are aggregated before each shuffle and salted in each join.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerlens.functions.flags import is_fraud
from ledgerlens.functions.reshape import explode_records
from ledgerlens.functions.stats import total
from ledgerlens.operators.cleaning import filter_types, filter_fraud
from ledgerlens.operators.joins import SkewSalter, join_lookup_table, prefilter
from ledgerlens.scratch import MaterializedFrame, checkpoint, stash
from ledgerlens.session import choose_partition_count

_ITERATIONS_PER_CHECKPOINT = 2
_HOPS_PER_COMPACTION = 8


def get_transfer_edges(ledger: DataFrame) -> DataFrame:
    """Return transfers with non-empty account names as ``source`` to ``target`` edges."""
    has_both_accounts = (col("nameOrig") != "") & (col("nameDest") != "")
    renames = {"nameOrig": "source", "nameDest": "target"}
    return (
        filter_types(ledger, ["TRANSFER"])
        .filter(has_both_accounts)
        .withColumnsRenamed(renames)
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    endpoints = least("source", "target"), greatest("source", "target")
    pairs = edges.filter(col("source") != col("target")).select(*endpoints)
    return pairs.toDF("source", "target").distinct()


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    source, target = col("source"), col("target")
    return edges.select(
        explode_records(
            [{"source": source, "target": target}, {"source": target, "target": source}]
        )
    )


def _relabel(
    df: DataFrame,
    column: str,
    labels: MaterializedFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.part(labels.frame.toDF(column, "_label"))
    labelled = join_lookup_table(df, lookup, [column], keys_from=keys_from)
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _compute_contraction_labels(edges: DataFrame, seed: int) -> MaterializedFrame:
    """Assign each ``node`` a ``label`` by following parent pointers for two hops.

    A node's parent is the node with the lowest seeded name hash among itself and its neighbours.
    """
    source, target = (
        struct(
            xxhash64(lit(seed), endpoint).alias("height"), col(endpoint).alias("node")
        )
        for endpoint in ("source", "target")
    )
    parent = F.min(least(source, target))["node"].alias("label")
    parents = checkpoint(
        _to_bidirectional_edges(edges).groupBy(col("source").alias("node")).agg(parent)
    )
    return checkpoint(_relabel(parents.frame, "label", parents))


def find_connected_components(edges: DataFrame) -> MaterializedFrame:
    """Return each non-isolated ``node`` with the ``label`` of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each iteration merges nodes
    with the same label, removing a constant fraction of them. The number of iterations is
    logarithmic even for long chains, and each is cheaper than the last.
    """
    label_maps = []
    remaining = stash(_to_undirected_edges(edges)).frame
    while not label_maps or not remaining.isEmpty():
        # Use each seed for two iterations so a hub with the lowest hash absorbs its neighbours.
        label_map = _compute_contraction_labels(remaining, seed=len(label_maps) // 2)
        label_maps.append(label_map)
        contracted = _relabel(
            _relabel(remaining, "source", label_map), "target", label_map, remaining
        )
        remaining = stash(_to_undirected_edges(contracted)).frame
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = checkpoint(_relabel(label_map.frame, "label", labels))
    return labels


def fraud_rings(ledger: DataFrame) -> DataFrame:
    """Assign each account involved in a fraudulent transfer to a fraud ring.

    A ring is a weakly connected component of the graph of fraudulent transfers.
    Its ID is the smallest account name in the component.
    """
    fraud_edges = checkpoint(
        filter_fraud(get_transfer_edges(ledger)).select("source", "target", "amount")
    ).frame
    endpoints = explode_records(
        [
            {"account": col("source"), "sent": 1, "amount": col("amount")},
            {"account": col("target"), "sent": 0, "amount": 0.0},
        ]
    )
    accounts = fraud_edges.select(endpoints).groupBy("account")
    accounts = accounts.agg(
        F.sum("sent").alias("sent"), F.sum("amount").alias("amount")
    )
    singletons = accounts.withColumn("ring", col("account"))
    members = checkpoint(
        _relabel(singletons, "ring", find_connected_components(fraud_edges))
    ).frame
    rings = members.groupBy("ring").agg(
        F.min("account").alias("ring_id"),
        count("*").alias("ring_size"),
        F.sum("sent").alias("ring_transfers"),
        total("amount").alias("ring_amount"),
    )
    return join_lookup_table(members.select("account", "ring"), rings, ["ring"]).drop(
        "ring"
    )


@contextmanager
def following(edges: MaterializedFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins per-``account`` values to each account's outgoing edges.

    The edges are partitioned, sorted and cached once, so each call shuffles only the values.
    """
    salter = SkewSalter(edges.frame, ["source"], edges.rows)
    join_keys = salter.join_keys
    num_partitions = choose_partition_count(edges.frame.sparkSession, edges.bytes)
    salted_edges = salter.spread(edges.frame).repartition(num_partitions, *join_keys)
    cached_edges = salted_edges.sortWithinPartitions(*join_keys).persist()

    def join_out_edges(values: DataFrame) -> DataFrame:
        return cached_edges.join(
            salter.repeat(values.withColumnRenamed("account", "source")), join_keys
        )

    try:
        yield join_out_edges
    finally:
        cached_edges.unpersist()


def trace_funds(ledger: DataFrame) -> DataFrame:
    """Find every account reachable from a fraudulent transfer along a time-ordered path.

    A transfer is tainted if it is fraudulent, or if its sender had received a tainted transfer by
    that hour. Iteration ``d`` finds each account's earliest arrival time within ``d`` hops. Only
    accounts whose arrival time improved are materialized as the next frontier.
    """
    transfers = get_transfer_edges(ledger).filter(isnotnull("step"))
    seeds = (
        filter_fraud(transfers)
        .groupBy(col("target").alias("account"))
        .agg(F.min("step").alias("first_step"), count("*").alias("tainted"))
    )
    non_fraud_edges = (
        transfers.filter(~is_fraud().eqNullSafe(True))
        .groupBy("source", "target", "step")
        .agg(count("*").alias("tainted"))
    )
    with following(stash(non_fraud_edges)) as join_out_edges:

        def propagate_taint(accounts: DataFrame) -> DataFrame:
            out_edges = join_out_edges(accounts.select("account", "first_step"))
            tainted_edges = out_edges.filter(col("step") >= col("first_step"))
            return tainted_edges.select(
                col("target").alias("account"), "step", "tainted"
            )

        reached = frontier = stash(
            seeds.drop("tainted").withColumn("min_depth", lit(1))
        ).frame
        for depth in itertools.count(2):
            earliest_step = F.min("step").alias("step")
            arrivals = stash(
                propagate_taint(frontier).groupBy("account").agg(earliest_step)
            )
            if not arrivals.rows:
                break
            frontier = stash(_find_improved_arrivals(reached, arrivals, depth)).frame
            reached = reached.unionByName(frontier)
            if depth % _HOPS_PER_COMPACTION == 0:
                reached = stash(_aggregate_earliest_arrivals(reached)).frame

        reached = _aggregate_earliest_arrivals(reached)
        arrivals = (
            propagate_taint(reached).drop("step").unionByName(seeds.drop("first_step"))
        )
        traced = (
            reached.unionByName(arrivals, allowMissingColumns=True)
            .groupBy("account")
            .agg(
                F.min("min_depth").alias("min_depth"),
                F.min("first_step").alias("first_step"),
                F.sum("tainted").alias("tainted_transfers"),
            )
        )
        return checkpoint(traced).frame


def _aggregate_earliest_arrivals(reached: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("first_step", "min_depth"))
    return reached.groupBy("account").agg(*min_exprs)


def _find_improved_arrivals(
    reached: DataFrame, arrivals: MaterializedFrame, depth: int
) -> DataFrame:
    """Return accounts that are newly reached at ``depth`` or now have an earlier arrival time."""
    return (
        prefilter(reached, arrivals, ["account"])
        .unionByName(arrivals.frame, allowMissingColumns=True)
        .groupBy("account")
        .agg(F.min("step").alias("arrived"), F.min("first_step").alias("known"))
        .filter(isnull("known") | (col("arrived") < col("known")))
        .select(
            "account", col("arrived").alias("first_step"), lit(depth).alias("min_depth")
        )
    )


def propagate_risk(
    ledger: DataFrame, iterations: int = 10, label_weight: float = 0.5
) -> DataFrame:
    """Compute account risk scores by label propagation over the transfer network.

    An account's ``label`` is 1 if it ever sent a fraudulent transaction. Its ``risk`` starts at
    that label, and each iteration takes a weighted average of the label and mean neighbour risk.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    fraud_senders = (
        filter_fraud(ledger).select(col("nameOrig").alias("account")).distinct()
    )
    labels = checkpoint(fraud_senders.withColumn("label", lit(1))).frame
    edges = stash(
        _to_bidirectional_edges(_to_undirected_edges(get_transfer_edges(ledger)))
    )

    def compute_scores(messages: DataFrame, weight: float) -> DataFrame:
        label = coalesce(F.max("label"), lit(0))
        return (
            messages.select(col("target").alias("account"), "risk")
            .unionByName(labels, allowMissingColumns=True)
            .groupBy("account")
            .agg(
                count("risk").alias("neighbour_count"),
                label.alias("label"),
                (weight * label + (1 - weight) * avg("risk")).alias("risk"),
            )
            .filter(col("neighbour_count") > 0)
        )

    scores = compute_scores(edges.frame.withColumn("risk", lit(0.0)), weight=1.0)
    with following(edges) as join_out_edges:
        for remaining_iterations in reversed(range(iterations)):
            scores = compute_scores(
                join_out_edges(scores.select("account", "risk")), label_weight
            )
            if remaining_iterations % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpoint(scores).frame
    return scores
