"""Connected components of a bipartite graph (items linked through shared keys).

Each item starts labelled with itself; every round a key takes the smallest
label among its items and every item the smallest label among its keys.
Rounds repeat until no label changes, so the final label is the smallest
item of the component.  Each round is two aggregations and two joins;
partial aggregation keeps a key shared by many items cheap, and each round's
labels are checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root


def connected_components(items: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every item with the smallest item of its component.

    ``items``: one column ``item``.  ``edges``: columns ``item`` and ``key``.
    Returns (item, label).  Rounds run until nothing changes (at most the
    component diameter); ``max_rounds`` only turns a runaway into an error.
    """
    checkpoint_root(items.sparkSession)
    edges = edges.select("item", "key").distinct().checkpoint(eager=True)
    labels = items.select("item").distinct().withColumn("label", F.col("item")).checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"labels still changing after {max_rounds} rounds")
        key_labels = edges.join(labels, "item").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = edges.join(key_labels, "key").groupBy("item").agg(F.min("key_label").alias("proposed"))
        updated = (
            labels.join(proposed, "item", "left")
            .select("item", F.least("label", F.coalesce("proposed", "label")).alias("label"),
                    (F.coalesce(F.col("proposed") < F.col("label"), F.lit(False))).alias("__changed"))
            .checkpoint(eager=True)
        )
        changed = updated.where("__changed").limit(1).count()
        labels = updated.drop("__changed")
        if changed == 0:
            return labels
