"""From raw documents to a clean, deduplicated, mixed and encoded training corpus.

    spark-submit --py-files salesflow.zip corpus_pipeline.py TABLES OUTPUT

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return rows with the `documents` schema.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from salesflow.llm.language import fit_language_model, filter_by_language
from salesflow.llm.mixing import mix_sources
from salesflow.llm.queries import SOURCE_WEIGHTS
from salesflow.llm.segmentations import sample_segmentations
from salesflow.llm.simhash import drop_near_duplicates
from salesflow.llm.toxicity import drop_toxic, fit_toxicity_model
from salesflow.sources.tables import read_table
from salesflow.storage.scratch import release, stage_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after normalizing obfuscated text."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample, truncate or drop documents so each source meets its target share of words."""
    mixed_df = mix_sources(docs, SOURCE_WEIGHTS, max_epochs=3).documents(docs)
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document as several distinct SentencePiece segmentations."""
    return sample_segmentations(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mixing", mix_by_source_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES[:-1]:
        staged_df = stage_result(partial(apply_stage, spark, docs, sf_dir))
        release(docs)
        docs = staged_df
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded corpus")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
