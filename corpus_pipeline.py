"""Five-stage pipeline that converts raw documents to token IDs for training.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the output of the previous one. All stages but the last preserve their input
columns, including any extra ones, and empty input produces empty output. Each stage's output is
checkpointed as Parquet in the shared directory, so losing an executor requires recomputing at most
part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from orderloom.llm import language, mixing, personal_data, pieces, simhash, tables
from orderloom.llm.tasks import unique_column_name
from orderloom.session import build_session
from orderloom.sources.scratch import new_scratch_path, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have a top language probability below 0.5.

    The model is trained on the labelled documents outside the holdout set. Missing `lang` values
    are filled in.
    """
    model = language.fit_language_model(docs.filter(~language.is_held_out()))
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest ID per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags, keeping all rows and updating `n_chars` where the length changes."""
    original_length_col = unique_column_name(docs, "length_before")
    masked = personal_data.mask_personal_data(
        docs.withColumn(original_length_col, length("text"))
    )
    updated_length = when(length("text") != col(original_length_col), length("text"))
    return masked.withColumn("n_chars", coalesce(updated_length, "n_chars")).drop(
        original_length_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing by source, language and topic; null is its own group."""
    return mixing.rebalance_corpus(docs, budget_share=0.5)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into `ids` and verify the round trip. Null text yields no token IDs."""
    model_path = tables.tokenizer_path(tables.SENTENCEPIECE_FILE)
    return pieces.encode_and_verify(docs, model_path, keep=["doc_id", "lang", "source"])


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the directory `sf_dir`."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into token ids for training."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
