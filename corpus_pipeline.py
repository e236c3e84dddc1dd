"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory of Parquet
tables, including `labels` and `benchmark`. Every stage but the last returns the columns of `docs`.
Each stage's output is materialized to shared storage and read back by the next, so losing an
executor only requires rerunning its tasks in the current stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from rotorwatch.cluster import materialize, repartition_for_parallelism
from rotorwatch.llm.batches import temp_column_name
from rotorwatch.llm.decontamination import BenchmarkIndex, decontaminate
from rotorwatch.llm.packing import pack_documents
from rotorwatch.llm.queries import (
    PACKING_END_ID,
    TOKENIZER_FILE,
    read_table,
    train_toxicity_model,
)
from rotorwatch.llm.secret_scan import SecretScanner
from rotorwatch.llm.simhash import drop_near_duplicates
from rotorwatch.llm.tokens import Encoder
from rotorwatch.llm.toxicity import drop_toxic
from rotorwatch.session import build_session


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labels and filter out toxic documents. Empty texts are kept."""
    return drop_toxic(
        repartition_for_parallelism(docs),
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated."""
    index = BenchmarkIndex.build(read_table(spark, sf_dir, "benchmark"))
    return _apply_text_transform(docs, lambda df: decontaminate(df, index))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No documents are dropped."""
    return _apply_text_transform(docs, SecretScanner().redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return segments with token ids and a checksum."""
    segments_df = pack_documents(
        docs, Encoder.load(spark, TOKENIZER_FILE, PACKING_END_ID)
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and update `n_chars` for rows whose text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_length_col = temp_column_name()
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    transformed_df = transform(docs.withColumn(old_length_col, length))
    n_chars = when(length != col(old_length_col), length).otherwise(col("n_chars"))
    return transformed_df.withColumn("n_chars", n_chars).drop(old_length_col)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
