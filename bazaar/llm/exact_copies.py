"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New texts are reduced to one row per digest and
anti-joined with it by sort-merge, for which the index is not shuffled; what it lacks is appended. Every
step is a DataFrame operation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bazaar.llm.storage import Workspace
from bazaar.operators.joins import join_totals


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text without its ASCII white space, in lower-case hex; NULL counts as the empty text."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


class DigestIndex:
    """A stored table of digests, each with the id of the document that stands for its text.

    ``path`` is a folder that the index keeps to itself, and ``name`` the table's name in the catalog, where a session without a lasting
    catalog creates it anew over the same files. ``buckets`` is fixed for the life of an index: allow about a million digests for each.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int, id_type: str = "bigint"):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(f"create table if not exists {name} (digest string, keep_id {id_type}) using parquet "
                  f"clustered by (digest) sorted by (digest) into {buckets} buckets location '{path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, found: DataFrame) -> None:
        """Append the rows (digest, keep_id) whose digest the index lacks; ``found`` has each digest once."""
        new = found.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)


def drop_exact_copies(documents: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Compare documents with the index and with each other, and add their new texts to it.

    Returns a row for every document: doc_id, keep_id (the document that stands for its text), group_size (rows
    of ``documents`` with that text), kept, and text_sha256. Texts are equal if they differ in ASCII white space only; NULL counts as
    empty. A text that the index knows keeps its document. Of new ones, the row with the most characters stays, then the smallest
    id. Rows with the same id and text are judged as one document, rows without an id stand for a text only if no other does, and other
    columns are ignored. Giving the same documents again changes neither the index nor the answer.
    """
    work = Workspace(documents.sparkSession, "exact-copies")
    texts = work.store(documents.select(F.col(id_column).alias("doc_id"), text_digest(text_column).alias("digest"), F.length(text_column).alias("size")))
    first = F.min(F.struct((-F.coalesce("size", F.lit(0))).alias("size"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = work.store(texts.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).select("digest", F.col("first.doc_id").alias("keep_id"), "n"))
    index.add(groups)
    standing = work.store(groups.drop("keep_id").join(index.table().hint("merge"), "digest").withColumn("group_size", F.col("n")))
    return join_totals(texts, standing, "digest", "n").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
