"""Clean a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts. Rows keep their columns until the last stage,
which adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table, tokenizer_file, written
from tradewind.llm.decontamination import without_leaks
from tradewind.llm.near_duplicates import without_near_duplicates
from tradewind.llm.secrets import redacted
from tradewind.llm.subwords import subword_ids
from tradewind.llm.toxicity import THRESHOLD, fit_on_corpus


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    scored = fit_on_corpus(spark, folder).add_score(documents, "toxicity_score_of_stage")
    return scored.filter(F.col("toxicity_score_of_stage") < THRESHOLD).select(documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(documents, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; n_chars follows where a text changes."""
    clean = documents.select(F.struct("*").alias("row"), redacted("text").alias("clean"))
    columns = []
    for name in documents.columns:
        column = F.col("row")[name]
        if name == "text":
            column = F.col("clean")
        elif name == "n_chars":
            changed = ~F.col("row")["text"].eqNullSafe(F.col("clean"))
            column = F.when(changed, F.length("clean")).otherwise(column).cast(documents.schema[name].dataType)
        columns.append(column.alias(name))
    return clean.select(columns)


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text as the column token_ids."""
    kept = [c for c in documents.columns if c != "token_ids"]
    return documents.select(*kept, subword_ids("text", tokenizer_file("piece_bpe_32k.model")).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), f"corpus-{name}")
    return documents
