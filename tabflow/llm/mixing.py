"""Mixing sources to target weights by hierarchical budgeting.

A token budget flows down a tree such as domain, language, source.  At each
node the children share it by their weights; what a child can't use goes to
its siblings first, and only what all of them can't use stays with their
ancestors to be spent elsewhere.  Each leaf then contributes whole passes over
its documents and a prefix of one more pass, each in its own seeded order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.common import WHITE_SPACE, free_name, landed, row_key, word_list

#: Passes over a leaf at most.
MAX_EPOCHS = 4
SEED = 20
#: Documents in one range of the seeded order, about; a leaf's cut is sought inside one range.
DOCS_PER_RANGE = 20_000
#: The name of the branch for NULL.
NONE = "(none)"


def node_path(levels: list[Column]) -> Column:
    """A tree node's path, such as `web/en/src0`."""
    return F.concat_ws("/", *(F.coalesce(level.cast("string"), F.lit(NONE)) for level in levels))


def share_budget(children: DataFrame) -> DataFrame:
    """Divide each parent's budget among its children.

    `children` has parent, path, budget (the parent's), weight and capacity.
    A child gets its weighted share or its capacity, whichever is less, and
    what full children leave is shared again among the others: the common rate
    is found in one running sum over the children by capacity per weight.
    Returns path and budget.
    """
    family = Window.partitionBy("parent")
    by_fill = family.orderBy(F.col("fill"), F.col("path"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0.0))
    rates = (
        children.withColumn("fill", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(math.inf))
        .withColumn("rate", F.try_divide(F.col("budget") - total("capacity", before),
                                         F.sum("weight").over(family) - total("weight", before)))
        .withColumn("rate", F.max(F.when(F.col("rate") < F.col("fill"), F.col("rate"))).over(family)))
    share = F.when(F.col("rate").isNull(), F.col("capacity")).otherwise(
        F.least(F.col("capacity"), F.greatest(F.col("rate"), F.lit(0.0)) * F.col("weight")))
    return rates.select("path", F.when(F.col("weight") > 0, share).otherwise(0.0).alias("budget"))


def leaf_budgets(leaves: DataFrame, n_levels: int, weights: Mapping[str, float], budget: float,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Token budget of each leaf; `leaves` has path, names (one per level) and tokens.

    `weights` gives a node's weight among its siblings by path; others weigh 1.
    """
    spark = leaves.sparkSession
    given = spark.createDataFrame(list(weights.items()) or [("", 1.0)], "path string, weight double")
    budgets = spark.createDataFrame([("", float(budget))], "path string, budget double")
    for depth in range(1, n_levels + 1):
        up_to = lambda n: F.concat_ws("/", F.slice("names", 1, n))
        nodes = (leaves.groupBy(up_to(depth).alias("path"), up_to(depth - 1).alias("parent"))
                 .agg((F.sum("tokens") * float(max_epochs)).alias("capacity")))
        budgets = share_budget(
            nodes.join(given, "path", "left").fillna(1.0, ["weight"])
            .join(budgets.withColumnRenamed("path", "parent"), "parent"))
    return budgets


def mix(docs: DataFrame, levels: list[Column], weights: Mapping[str, float], *, budget_share: float = 1.0,
        doc_id: str = "doc_id", text: str = "text", max_epochs: int = MAX_EPOCHS, seed: int = SEED,
        copies: str = "copies") -> DataFrame:
    """The documents chosen for a mixture, with the number of times each is used in `copies`.

    The budget is `budget_share` of the corpus's words.  NULL levels are a
    branch of their own.  Texts without a word cost and bring nothing and are
    left out.  Repeated rows stand at the same place of the order, so all of
    them are chosen or none.
    """
    if copies.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"column {copies} exists already")
    sized = landed(docs.select(
        F.array(*(F.coalesce(level.cast("string"), F.lit(NONE)) for level in levels)).alias("names"),
        F.xxhash64(row_key(doc_id, text)).alias("doc"), F.size(word_list(F.col(text))).cast("long").alias("tokens"))
        .filter(F.col("tokens") > 0).withColumn("path", F.array_join("names", "/")), "document-sizes")
    leaves = landed(sized.groupBy("path", "names").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")), "leaves")
    size = leaves.agg(F.sum("tokens"), F.sum("docs")).first()
    cuts = landed(_cuts(sized, leaves, len(levels), weights, budget_share * (size[0] or 0), size[1] or 0, max_epochs, seed), "cuts")
    path, full, cut = free_name(docs, "path", "full", "cut")
    chosen = (docs.withColumn(path, node_path(levels))
              .join(cuts.select(F.col("path").alias(path), F.col("full").alias(full), F.col("cut").alias(cut)), path)
              .filter(F.btrim(text, F.lit(WHITE_SPACE)) != ""))
    extra = _order(F.xxhash64(row_key(doc_id, text)), F.col(full), seed) <= F.col(cut)
    return (chosen.withColumn(copies, F.col(full) + F.when(extra, 1).otherwise(0))
            .filter(F.col(copies) > 0).select(*docs.columns, copies))


def _order(doc: Column, epoch: Column, seed: int) -> Column:
    """A document's place in a pass: a seeded hash, so no pass has to be sorted as a whole."""
    return F.xxhash64(F.lit(seed), epoch, doc)


def _cuts(sized: DataFrame, leaves: DataFrame, n_levels: int, weights: Mapping[str, float], budget: float,
          n_docs: int, max_epochs: int, seed: int) -> DataFrame:
    """Per leaf its whole passes, `full`, and `cut`, the last place of the next pass that the budget reaches.

    Token sums per range of the order show in which range the budget ends;
    only that range's documents are put in order.
    """
    bits = max(1, math.ceil(math.log2(max(2, n_docs / DOCS_PER_RANGE))))
    plan = landed(leaf_budgets(leaves, n_levels, weights, budget, max_epochs).join(leaves, "path").select(
        "path", "tokens", "budget", F.least(F.lit(max_epochs), F.floor(F.col("budget") / F.col("tokens") + 1e-9)).cast("int").alias("full"))
        # A budget that rounds up to whole passes leaves nothing over.
        .withColumn("rest", F.when(F.col("full") < max_epochs, F.greatest(F.lit(0.0), F.col("budget") - F.col("full") * F.col("tokens"))).otherwise(0.0))
        .drop("tokens", "budget"), "leaf-plan")
    placed = sized.join(plan, "path").withColumn("place", _order(F.col("doc"), F.col("full"), seed))
    placed = placed.withColumn("range", F.shiftright("place", 64 - bits))
    before = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("path", "range", "rest").agg(F.sum("tokens").alias("tokens"))
              .withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))))
    last = landed(ranges.filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
                  .select("path", "range", "before"), "last-ranges")
    running = Window.partitionBy("path").orderBy("place")
    inside = (placed.join(last, ["path", "range"]).withColumn("upto", F.col("before") + F.sum("tokens").over(running))
              .filter(F.col("upto") <= F.col("rest")).groupBy("path").agg(F.max("place").alias("inside")))
    start = F.shiftleft(F.col("range").cast("long"), 64 - bits) - 1
    return (plan.join(last, "path", "left").join(inside, "path", "left")
            .select("path", "full", F.coalesce("inside", F.when(F.col("range") > -(1 << (bits - 1)), start)).alias("cut")))
