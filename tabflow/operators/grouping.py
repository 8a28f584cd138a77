"""Groups of ids that shared keys connect, over chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.sources.tables import shared_root


def connected_groups(members: DataFrame) -> DataFrame:
    """For each id of `members` (id, key) that shares a key, the smallest id of its group: columns id and group.

    Ids that share a key are linked through the smallest label among them, so
    a key that very many ids have makes no pairs.  Each round an id also takes
    over its label's own label, so long chains take few rounds.  Ids whose
    keys are all their own, and NULL keys, are left out.
    """
    shared_root(members.sparkSession)
    shared = members.where(F.col("key").isNotNull()).groupBy("key").agg(
        (F.min("id") != F.max("id")).alias("shared")).where("shared").select("key")
    linked = members.join(shared, "key", "left_semi").distinct().checkpoint(eager=True)
    labels = linked.select("id").distinct().withColumn("group", F.col("id"))
    while True:
        least = linked.join(labels, "id").groupBy("key").agg(F.min("group").alias("least"))
        reached = linked.join(least, "key").groupBy("id").agg(F.min("least").alias("least"))
        stepped = labels.join(reached, "id").select("id", F.col("group").alias("old"), F.least("group", "least").alias("group"))
        stepped = stepped.checkpoint(eager=True)
        ahead = stepped.select(F.col("id").alias("group"), F.col("group").alias("next"))
        labels = stepped.join(ahead, "group").select("id", F.col("next").alias("group")).checkpoint(eager=True)
        if stepped.where("old <> group").isEmpty():
            return labels
