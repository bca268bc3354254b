"""Resolving records that point at or link to one another.

Both algorithms are iterative Spark jobs: each round is a join and an
aggregate over the whole edge set, and the lineage is cut every round with a
reliable checkpoint so a long loop neither grows its plan nor loses work
when an executor dies. The driver only decides whether to go on, from a
count; no node or edge list passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dedupkit.session import checkpointed


def follow_pointers(pointers: DataFrame, node: str = "node", target: str = "target") -> DataFrame:
    """Follow ``node -> target`` pointers to the end of each chain.

    ``pointers`` holds at most one pointer per node. A chain ends at the first
    node without a pointer; that node is the ``survivor`` and ``hops`` counts
    the pointers followed. Nodes on or leading into a cycle get NULL for both.

    Pointer jumping: each round replaces a pointer by its target's pointer and
    adds their hop counts, so a chain of length L resolves in about log2(L)
    rounds. A path without a cycle has fewer hops than there are pointers, so
    any unresolved node whose hop count reaches that number is on a cycle.
    """
    state = checkpointed(
        pointers.select(F.col(node).alias("node"), F.col(target).alias("cur"))
        .withColumn("hops", F.lit(1).cast("long"))
    )
    has_pointer = state.select(F.col("node").alias("cur"), F.lit(False).alias("terminal"))
    state = checkpointed(
        state.join(has_pointer, "cur", "left").withColumn("done", F.coalesce("terminal", F.lit(True))).drop("terminal")
    )
    limit = state.count()
    while True:
        pending = state.where(~F.col("done") & (F.col("hops") < limit)).limit(1).count()
        if pending == 0:
            break
        step = state.select(
            F.col("node").alias("cur"),
            F.col("cur").alias("next_cur"),
            F.col("hops").alias("next_hops"),
            F.col("done").alias("next_done"),
        )
        moved = state.join(step, "cur", "left")
        jump = ~F.col("done") & F.col("next_cur").isNotNull()
        state = checkpointed(
            moved.select(
                "node",
                F.when(jump, F.col("next_cur")).otherwise(F.col("cur")).alias("cur"),
                F.when(jump, F.col("hops") + F.col("next_hops")).otherwise(F.col("hops")).alias("hops"),
                F.when(jump, F.col("next_done")).otherwise(F.col("done")).alias("done"),
            )
        )
    return state.select(
        F.col("node").alias(node),
        F.when(F.col("done"), F.col("cur")).alias("survivor"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )


def connected_components(links: DataFrame, node: str = "node", attr: str = "attr") -> DataFrame:
    """Connected components of nodes linked through shared attribute values.

    ``links`` has one row per (node, attribute value). Two nodes are linked
    when they share a value; components are the transitive closure. The graph
    is kept bipartite (node - value) instead of expanding all pairs of nodes
    sharing a value, so a value held by a million nodes costs a million
    edges, not a trillion.

    Min-label propagation with shortcuts: every node starts with its own id
    as label; each round a value takes the smallest label of its nodes, and
    both a node and the node that is its label take the smallest label of the
    node's values. Then a node takes the label of its label (labels are always
    node ids of the same component, so this is safe). Lowering the label's own
    label moves whole groups at once, so a chain of L links settles in about
    log2(L) rounds in any order of ids. Rounds repeat until no label changes. Returns ``node`` and ``component``, the smallest node id
    of its component, for every node of ``links``; a node whose values are
    all NULL links nothing and is its own component.
    """
    base = checkpointed(links.select(F.col(node).alias("n"), F.col(attr).alias("a")).distinct())
    edges = base.where(F.col("a").isNotNull())
    labels = checkpointed(base.select("n").distinct().withColumn("label", F.col("n")))
    while True:
        labelled = edges.join(labels, "n")
        by_value = labelled.groupBy("a").agg(F.min("label").alias("value_label"))
        reached = labelled.join(by_value, "a").select(F.explode(F.array("n", "label")).alias("n"), "value_label")
        proposed = reached.groupBy("n").agg(F.min("value_label").alias("proposed"))
        stepped = labels.join(proposed, "n", "left").select(
            "n", F.col("label").alias("old"), F.least("label", F.coalesce("proposed", "label")).alias("label")
        )
        # The shortcut reads the previous round's stored labels, not this round's plan.
        hop = labels.select(F.col("n").alias("label"), F.col("label").alias("hop"))
        updated = checkpointed(
            stepped.join(hop, "label", "left").select(
                "n",
                F.least("label", F.coalesce("hop", "label")).alias("label"),
                (F.least("label", F.coalesce("hop", "label")) < F.col("old")).alias("changed"),
            )
        )
        changed = updated.where("changed").limit(1).count()
        labels = updated.drop("changed")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
