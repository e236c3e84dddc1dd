"""Predefined corpus queries over a directory of Parquet tables, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rotorwatch.cluster import new_scratch_dir, repartition_for_parallelism
from rotorwatch.llm import quality, toxicity
from rotorwatch.llm.crf import ChainModel
from rotorwatch.llm.decontamination import BenchmarkIndex, find_contamination
from rotorwatch.llm.html_extraction import extract_main_text
from rotorwatch.llm.licenses import LicenseScanner
from rotorwatch.llm.packing import pack_documents
from rotorwatch.llm.secret_scan import RULES, SecretScanner
from rotorwatch.llm.simhash import group_near_duplicates
from rotorwatch.llm.token_files import read_token_files, write_token_files
from rotorwatch.llm.tokens import Encoder
from rotorwatch.sources.inputs import input_location

TOKENIZER_FILE = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_END_ID = 1
HOLD_OUT_EVERY = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(input_location(data_dir, name))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive terms, and their notices."""
    return LicenseScanner().scan(_read_documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    encoder = Encoder.load(spark, TOKENIZER_FILE, FILE_END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, encoder)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of those matches, and all secret spans."""
    rule_kinds = [rule.kind for rule in RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    scanned_df = SecretScanner(whole_matches=True).scan(
        _read_documents(spark, data_dir)
    )
    return scanned_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    index = BenchmarkIndex.build(read_table(spark, data_dir, "benchmark"))
    return find_contamination(_read_documents(spark, data_dir), index).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def train_toxicity_model(docs: DataFrame, labels_df: DataFrame) -> ChainModel:
    """Train a toxicity tagger, excluding the labels of the 20% holdout set."""
    return toxicity.fit_from_documents(docs, labels_df.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and holdout flag."""
    labels_df = read_table(spark, data_dir, "labels")
    model = train_toxicity_model(read_table(spark, data_dir, "documents"), labels_df)
    scored_df = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in the packed sequences."""
    encoder = Encoder.load(spark, TOKENIZER_FILE, PACKING_END_ID)
    return pack_documents(read_table(spark, data_dir, "documents"), encoder).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        repartition_for_parallelism(read_table(spark, data_dir, "pages"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality flags, using thresholds per language and source."""
    return quality.assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = group_near_duplicates(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % HOLD_OUT_EVERY).eqNullSafe(0)
