"""Jobs that apply the operators to the tables of a data folder.

Each takes ``(spark, data_dir)`` and works on every row of its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    backoff_scores,
    centroid_clusters,
    decontaminate,
    fill_in_middle,
    jaccard_join,
    language,
    lattice,
    nearest_vectors,
    packing,
    quality,
    repeated_spans,
    secret_scan,
    warc,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_model(documents: DataFrame) -> secret_scan.SecretModel:
    """A model of secrets, from the findings of all documents, labelled by how they are assigned."""
    return secret_scan.fit_secrets(secret_scan.label_by_assignment(secret_scan.candidates(documents)))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in the documents, by position and digest instead of value."""
    documents = _table(spark, data_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_model(documents))
    return found.withColumn("value", F.sha2("value", 256)).withColumnRenamed("value", "value_sha256")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of 80 % shared five-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more."""
    return lattice.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"),
                                      _table(spark, data_dir, "benchmark"))


def _fold(folds: int):
    """Fold of a document, which does not depend on its order or neighbours."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = _table(spark, data_dir, "documents")
    model = language.fit_languages(documents.where(_fold(5) != 0))
    return language.identify(documents, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous", "unlearned")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where("quality is not null").where(_fold(3) != 1)
    good = documents.join(labels.where("quality = 1"), "doc_id", "left_semi")
    share = labels.agg(F.avg("quality")).head()[0]
    model = quality.fit_quality(good, documents, 0.5 if share is None else share)
    return quality.score_quality(documents, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without spans of 20 words seen earlier, as a digest."""
    return repeated_spans.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to web archives and read back."""
    records = warc.read_archives(warc.write_archives(_table(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document against the counts of all."""
    return backoff_scores.score_documents(_table(spark, data_dir, "documents"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut for filling in the middle, as digests of the result and of the text rebuilt from it."""
    stored = fill_in_middle.store_frames(_table(spark, data_dir, "documents"))
    return fill_in_middle.digests(fill_in_middle.fill_in_middle(stored))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors grouped around 16 centroids."""
    return centroid_clusters.cluster_vectors(_table(spark, data_dir, "embeddings")).drop("centroid")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, among all."""
    return nearest_vectors.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
