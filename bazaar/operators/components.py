"""Connected components of a graph held in a DataFrame."""

from itertools import count

from pyspark.sql import DataFrame, functions as F

from bazaar.operators.joins import join_totals
from bazaar.sources.sinks import run_folder


def components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach: (node, root).

    ``edges`` has columns a and b of one sortable type, in any direction; repeats and loops
    do no harm. Each pass hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until only stars are left. A pass writes as many edges as it reads
    at most, and the number of passes grows with the logarithm of the longest chain. A node
    that most edges lead to is no hot key, as its edges are not gathered in one task.
    """
    folder, numbers = run_folder(edges.sparkSession, "components"), count()

    def stored(df):
        """Written and read back: small files share tasks, which the partitions of a checkpoint don't."""
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def lowest(df):
        return stored(df.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n")))

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        low = lowest(both)
        # In a star, a node with a smaller neighbour has no other.
        if low.where("low < a and n > 1").isEmpty():
            break
        # Repeated edges may come out here; they are dropped once, at the end of the pass.
        edges = stored(join_totals(both, low.withColumn("low", F.least("a", "low")), "a", "n").where("b > a")
                       .select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = lowest(edges)
        edges = stored(join_totals(edges, low, "a", "n").where("b != low")
                       .select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(low.select("a", "low")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
