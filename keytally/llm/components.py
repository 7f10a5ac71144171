"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): every node links its larger neighbours to its smallest
one, then its smaller neighbours to it. The number of passes grows with the logarithm
of the graph's size, and no step gathers a node's neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.session import ensure_checkpoint_dir


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours, and the node itself, to the smallest of
    its neighbours and itself."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    larger = both.where("other > node").join(least, "node").select("other", "least")
    return larger.toDF("high", "low").distinct()


def _to_smaller_neighbour(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    below = links.join(least, "high").where("low > least").select("low", "least")
    return below.union(least).toDF("high", "low").distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node that it reaches), for
    every node of ``links`` but the smallest of each component.

    ``links`` has two columns of comparable values; order, repetition and links of a
    node to itself don't matter, and rows with nulls are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = map(F.col, links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = None
    while True:
        links = _to_smaller_neighbour(_to_smallest_neighbour(links)).checkpoint()
        # An order-free digest of all links: the same twice means that nothing moved.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "component")
        before = state
