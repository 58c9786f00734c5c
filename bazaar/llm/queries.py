"""Jobs over whole tables of a folder: documents, labels, embeddings and pages."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.llm import exact_copies, hybrid_search, licenses, main_text, mixing, nearest, packing, quality, ranked_search, similarity_join
from bazaar.sources.sinks import run_folder
from bazaar.sources.tables import table_path

#: Every how-manieth row, by id, is a query of the searches.
DOCUMENT_QUERIES, VECTOR_QUERIES = 50, 100
ACCEPTED = 0.7


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How a mix towards even sources, languages and topics treats every document."""
    return mixing.mix_sources(_read(spark, folder, "documents")).select("doc_id", "source", "lang", "mix.*")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document, summed up, with the places found."""
    found = _read(spark, folder, "documents").select("doc_id", licenses.license_scan("text").alias("found")).select("doc_id", "found.*")
    label = lambda column: F.transform(column, lambda x: x.label)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", F.col("words").alias("n_words"), F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(label("phrases")).alias("base_labels"), joined(F.concat(label("phrases"), label("notices"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0))).alias("score"), "notices")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, with a checksum of its token ids."""
    return packing.pack(_read(spark, folder, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return similarity_join.near_duplicates(_read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest.nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % VECTOR_QUERIES == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = _read(spark, folder, "pages").select("page_id", "url", main_text.page_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match every fiftieth document best, word by word."""
    documents = _read(spark, folder, "documents")
    return ranked_search.ranked_search(documents, documents.where(F.col("doc_id") % DOCUMENT_QUERIES == 0))


def quality_model(spark: SparkSession, folder: str, documents: DataFrame) -> quality.Model:
    """A model learned from the labelled documents that aren't held out."""
    return quality.train(documents, _read(spark, folder, "labels").where(~quality.held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document as the labels mark it, learned without the held-out quarter."""
    documents = _read(spark, folder, "documents")
    scored = documents.select("doc_id", quality.held_out().alias("held_out"),
                              quality.quality_score("text", quality_model(spark, folder, documents)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text, judged against a new digest index."""
    path = run_folder(spark, "digests")
    index = exact_copies.DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return exact_copies.drop_exact_copies(_read(spark, folder, "documents"), index)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return hybrid_search.hybrid_search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
