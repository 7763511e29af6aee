"""Turn a raw table of documents into tokens to train on, in five stages.

Every stage takes all documents that the one before it kept.  It returns the
columns of the table; the last one adds the tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.bpe import encode_texts
from seriesflow.llm.contamination import drop_contaminated
from seriesflow.llm.line_dedup import drop_widespread_lines
from seriesflow.llm.near_duplicates import drop_near_duplicates
from seriesflow.llm.toxicity import learn_toxicity, score_toxicity
from seriesflow.session import run_folder

#: Documents that score this or more are rejected as toxic.
TOXIC = 0.3


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a model fitted on the labelled ones does not find toxic."""
    tagger = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, tagger).where(F.col("toxicity") < TOXIC).select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    return drop_widespread_lines(docs).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_benchmarks_out(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids, and whether these decode to the same text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(docs, tokenizer_file, decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select(*docs.columns, "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("decodes_back"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", keep_benchmarks_out),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is kept as a table."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
