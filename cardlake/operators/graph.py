"""Customers linked by shared cards: connected components on DataFrames.

Components are found by iterated minimum-label propagation with pointer
jumping: each round every node takes the smallest label among itself and
its neighbours, then the label of its label. Each round is a few joins and
aggregations over edges and labels; the loop runs on the driver but only
counts changed labels. Labels are checkpointed to the shared checkpoint
folder every round, which cuts the lineage and lets a lost executor
recompute from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges(src, dst)``; a component is named by its smallest node.

    Labels only ever fall, so rounds go on until none changes. The label of a
    label is looked up once per distinct label, not once per node, so a giant
    component costs no more than a small one.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.col("src"), F.min("dst")).alias("label"))
    labels = labels.checkpoint()
    while True:
        neighbour = (
            both.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("nl").alias("nl"))
        )
        further = (
            labels.select("label").distinct().join(labels.select(F.col("node").alias("label"), F.col("label").alias("next")), "label").where("next < label")
        )
        lowered = (
            labels.join(neighbour, "node")
            .join(further, "label", "left")
            .select("node", F.least("label", "nl", "next").alias("label"), (F.least("nl", "next") < F.col("label")).alias("changed"))
            .checkpoint()
        )
        labels = lowered.drop("changed")
        if lowered.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")


def card_links(cards: DataFrame, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clients attached to each processed card id, and the ids that link two or more clients.

    A client is attached to a card id when a processed card row gives it the
    id or when one of its processed transactions uses an id that some card
    row holds. Returns ``(attached(card_id, client_id), linking(card_id, hub))``
    where ``hub`` is the smallest attached client.
    """
    owners = cards.select("card_id", "client_id").where(F.col("card_id").isNotNull() & F.col("client_id").isNotNull())
    known_ids = owners.select("card_id").distinct()
    users = (
        transactions.where(F.col("card_id").isNotNull() & F.col("client_id").isNotNull())
        .select("card_id", "client_id")
        .distinct()
        .join(known_ids, "card_id", "left_semi")
    )
    checkpoint_root(cards.sparkSession)
    attached = owners.unionByName(users).distinct().checkpoint()  # used several times; the inputs are read once
    linking = (
        attached.groupBy("card_id")
        .agg(F.count("*").alias("__k"), F.min("client_id").alias("hub"))
        .where(F.col("__k") >= 2)
        .drop("__k")
    )
    return attached, linking


def linked_client_groups(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Clients in groups of two or more linked through shared card ids.

    ``group_id`` is the group's smallest client id, ``group_size`` its clients
    and ``shared_cards`` the distinct card ids that link clients inside it.
    Each linking card becomes a star of edges to its smallest client, so a
    card shared by k clients adds k - 1 edges, never k².
    """
    attached, linking = card_links(cards, transactions)
    edges = (
        attached.join(linking, "card_id")
        .where(F.col("client_id") != F.col("hub"))
        .select(F.col("client_id").alias("src"), F.col("hub").alias("dst"))
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("group_size"))
    shared = (
        linking.join(labels, linking["hub"] == labels["node"])
        .groupBy("component")
        .agg(F.count_distinct("card_id").alias("shared_cards"))
    )
    return (
        labels.join(sizes, "component")
        .join(shared, "component", "left")
        .where(F.col("group_size") >= 2)
        .select(
            F.col("node").alias("client_id"),
            F.col("component").alias("group_id"),
            "group_size",
            F.coalesce(F.col("shared_cards"), F.lit(0)).cast("bigint").alias("shared_cards"),
        )
    )
