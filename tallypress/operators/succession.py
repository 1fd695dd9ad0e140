"""Resolve successor relationships between organisation codes, through chains of any length.

Both algorithms use pointer jumping, so the number of iterations is logarithmic in the length of the
longest chain. Each iteration is written to shared storage, and no codes are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.operators.joins import join_lookup
from tallypress.storage.scratch import IterationState, materialise


def _links(history: DataFrame) -> DataFrame:
    return history.filter(F.col("old_code") != F.col("new_code"))


def resolve_final_successors(history: DataFrame) -> DataFrame:
    """Return the ``final_code`` that replaces each former code, and the number of ``hops`` to reach it.

    A code's successor comes from its latest code change, with ties broken by the smallest new code. A chain
    that leads into a cycle is flagged ``in_ring`` and has a null ``final_code`` and ``hops``.
    """
    latest_successor = F.min(F.struct(-F.unix_date("effective_date"), "new_code"))[
        "new_code"
    ]
    first_hops_df = (
        _links(history).groupBy("old_code").agg(latest_successor.alias("reached"))
    )
    is_unresolved = ~F.col("ended")
    state = IterationState("chains")
    chains_df = state.store(
        first_hops_df.withColumns(
            {"hops": F.lit(1).cast("long"), "ended": F.lit(False)}
        )
    )
    # Each iteration resolves at least the shortest acyclic chain, so no progress means only cycles remain.
    prev_unresolved_count = None
    while (unresolved_count := chains_df.filter(is_unresolved).count()) not in (
        0,
        prev_unresolved_count,
    ):
        next_hops_df = chains_df.toDF(
            "reached", "next_reached", "next_hops", "next_ended"
        )
        extended_df = join_lookup(
            chains_df.filter(is_unresolved), next_hops_df, ["reached"], "left"
        ).select(
            "old_code",
            F.coalesce("next_reached", "reached").alias("reached"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        prev_unresolved_count = unresolved_count
        chains_df = state.store(
            chains_df.filter("ended").union(extended_df).hint("rebalance")
        )
    return chains_df.select(
        "old_code",
        F.when(F.col("ended"), F.col("reached")).alias("final_code"),
        F.when(F.col("ended"), F.col("hops").cast("int")).alias("hops"),
        is_unresolved.alias("in_ring"),
    )


def find_connected_components(history: DataFrame) -> DataFrame:
    """Label each linked ``org_code`` with the smallest code in its connected component, as ``family_code``.

    Uses minimum-label propagation, where a code's label acts as its parent. In each iteration, every edge sends
    each endpoint's label to the other endpoint and its parent, and every code looks up its own parent's label.
    """
    edge_directions = F.array(
        F.struct(
            F.col("old_code").alias("org_code"), F.col("new_code").alias("neighbour")
        ),
        F.struct(
            F.col("new_code").alias("org_code"), F.col("old_code").alias("neighbour")
        ),
    )
    edges_df = materialise(
        _links(history).select(F.inline(edge_directions)).distinct(), "links"
    )
    initial_labels_df = edges_df.groupBy("org_code").agg(
        F.least("org_code", F.min("neighbour")).alias("family_code")
    )
    state = IterationState("families")
    labels_df = state.store(initial_labels_df)
    converged = False
    while not converged:
        smaller_labels_df = join_lookup(
            join_lookup(edges_df, labels_df.toDF("neighbour", "offer"), ["neighbour"]),
            labels_df,
            ["org_code"],
        ).filter(F.col("offer") < F.col("family_code"))
        neighbour_labels_df = smaller_labels_df.select(
            F.explode(F.array("org_code", "family_code")).alias("org_code"), "offer"
        )
        parent_labels_df = join_lookup(
            labels_df, labels_df.toDF("family_code", "offer"), ["family_code"]
        )
        min_labels_df = (
            parent_labels_df.unionByName(neighbour_labels_df, allowMissingColumns=True)
            .groupBy("org_code")
            .agg(
                F.min("offer").alias("family_code"),
                (F.min("offer") < F.min("family_code")).alias("changed"),
            )
        )
        updated_df = state.store(min_labels_df)
        labels_df = updated_df.drop("changed")
        converged = updated_df.filter("changed").isEmpty()
    return labels_df
