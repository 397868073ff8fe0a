"""Queries that run the operators with production parameters on a directory of `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from salesflow.llm.collisions import cluster_embeddings
from salesflow.llm.language import fit_language_model, identify_languages
from salesflow.llm.mixing import mix_sources
from salesflow.llm.neighbours import find_nearest_neighbours
from salesflow.llm.segmentations import sample_segmentations
from salesflow.llm.simhash import cluster_by_simhash
from salesflow.llm.token_files import read_token_checksums, write_token_files
from salesflow.llm.toxicity import fit_toxicity_model, score_toxicity
from salesflow.sources.tables import read_table
from salesflow.storage.scratch import scratch_folder

# Assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with inclusion scores."""
    return sample_segmentations(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document with a model fitted on a 75% training split."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    predictions = identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vec_id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with a model fitted on an 80% training split."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each one's location, length and checksum."""
    output_dir = scratch_folder(spark)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, end_id=0)
    return read_token_checksums(spark, output_dir)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label and a cosine similarity of at least 0.98."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens sampled per document in a corpus-sized mixture capped at 3 epochs."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, SOURCE_WEIGHTS, max_epochs=3).taken_per_document()


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 3-word shingles, with a maximum Hamming distance of 3."""
    documents = read_table(spark, data_dir, "documents")
    clusters = cluster_by_simhash(documents, shingle_words=3, max_distance=3)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
