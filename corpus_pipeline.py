"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run`` writes as Parquet in
the shared folder and reads back for the next. All but the last keep the columns of documents.
"""

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm import mixing, packing, quality, queries, similarity_join
from bazaar.llm.storage import Workspace
from bazaar.sources.tables import table_path


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(spark, folder, docs)
    return docs.where(quality.quality_score("text", model) >= queries.ACCEPTED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity_join.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares of tokens."""
    return mixing.sample_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("accept_quality", accept_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
    return docs
