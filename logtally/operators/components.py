"""Connected components, and links between sets that share members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import stored


def components(links: DataFrame) -> DataFrame:
    """``item`` and ``component`` (the smallest item it is linked with over any number of links).

    ``links`` has the columns ``a`` and ``b``; items without links are left out. In every round
    each item joins the neighbour that comes first in a random order, twice over, and links between
    joined items fall away, so the rounds grow with the logarithm of the longest path. Items with
    very many links cost no task more than others: their links are only ever reduced to a minimum
    or joined to a single row.
    """
    edges = stored(links.where("a <> b").selectExpr("least(a, b) a", "greatest(a, b) b").distinct(), "links")
    roots = stored(edges.selectExpr("a item").union(edges.selectExpr("b item")).distinct().selectExpr("item", "item root"), "items")
    turn = 0
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), c.alias("item"))
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        best = both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("first"))
        joined = stored(best.select(F.col("a").alias("of"), F.least(F.col("first"), rank(F.col("a"))).getField("item").alias("to")), "joined")
        onward = joined.select(F.col("of").alias("to"), F.col("to").alias("next"))
        joined = stored(joined.join(onward, "to").select("of", F.col("next").alias("to")), "joined")
        for end in ("a", "b"):
            edges = edges.join(joined.select(F.col("of").alias(end), F.col("to").alias(f"{end}2")), end)
        edges = stored(edges.where("a2 <> b2").selectExpr("least(a2, b2) a", "greatest(a2, b2) b").distinct(), "links")
        moved = roots.join(joined, F.col("root") == F.col("of"), "left")
        roots = stored(moved.select("item", F.coalesce("to", "root").alias("root")), "items")
        turn += 1
    least = stored(roots.groupBy("root").agg(F.min("item").alias("component")), "components")
    return roots.join(least, "root").select("item", "component")


def linked_by_overlap(members: DataFrame, least: int) -> DataFrame:
    """``item`` and ``component`` of sets linked by at least ``least`` shared members.

    ``members`` has a row for each ``item`` (the set) and ``mark`` (its member). Sets without a link
    are their own component.

    With the rarest marks first, two sets that share ``least`` marks share one before the last
    ``least - 1`` of each, so marks that nearly all sets have bring nobody together. Sets meet at
    such a mark: first all with its largest set, which links whatever belongs together in bulk, and
    then, where a mark still has sets of several components, the sets outside its largest
    component with the others. Sets already connected are not compared.
    """
    marks = stored(members.select("item", "mark").distinct(), "marks")
    counts = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("item")
    rank = F.row_number().over(own.orderBy("n", "mark"))
    placed = marks.join(counts, "mark").select("item", "mark", F.count(F.lit(1)).over(own).alias("size"), rank.alias("rank"))
    placed = stored(placed.where(F.col("rank") <= F.col("size") - (least - 1)).select("item", "mark", "size"), "rare-marks")
    sets = stored(marks.groupBy("item").agg(F.collect_list("mark").alias("marks")), "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(sets.select(F.col("item").alias("a"), F.col("marks").alias("left")), "a").join(sets.select(F.col("item").alias("b"), F.col("marks").alias("right")), "b")
        return stored(sides.where(F.size(F.array_intersect("left", "right")) >= least).select("a", "b"), "links")

    largest = placed.groupBy("mark").agg(F.max(F.struct("size", "item")).alias("top")).select("mark", F.col("top.item").alias("head"))
    tried = stored(placed.join(largest, "mark").where("item <> head").selectExpr("least(item, head) a", "greatest(item, head) b").distinct(), "pairs")
    links = linked(tried)
    found = placed.join(components(links).withColumnRenamed("item", "of"), F.col("item") == F.col("of"), "left")
    found = stored(found.select("item", "mark", F.coalesce("component", "item").alias("component")), "marked-components")
    sizes = found.groupBy("mark", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("mark").agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("components")).where("components > 1")
    open_marks = found.join(main.select("mark", F.col("most.component").alias("main")), "mark")
    others = open_marks.where("component <> main").select("mark", F.col("item").alias("other"), F.col("component").alias("apart"))
    once = (F.col("component") == F.col("main")) | (F.col("item") < F.col("other"))
    pairs = open_marks.join(others, "mark").where((F.col("component") != F.col("apart")) & once)
    pairs = pairs.selectExpr("least(item, other) a", "greatest(item, other) b").distinct().join(tried, ["a", "b"], "left_anti")
    groups = components(links.union(linked(stored(pairs, "pairs")))).withColumnRenamed("item", "of")
    return sets.join(groups, F.col("item") == F.col("of"), "left").select("item", F.coalesce("component", "item").alias("component"))
