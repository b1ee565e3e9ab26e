"""From raw documents to packed training sequences.

Each stage reads what the one before kept: quality rules, toxicity, near
duplicates and benchmark passages remove documents, then the rest is packed.
Every stage's result is written, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import contamination_judge, read_phrases
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.packing import TOKENIZER_FILE, pack_documents
from shelfcast.llm.repetition import judge_quality
from shelfcast.llm.text_arrays import keep_rows, read_documents
from shelfcast.llm.toxicity import toxicity_judge, train_toxicity_model
from shelfcast.session import ship_package, write_table

SHINGLE_WORDS = 5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    ship_package(spark)
    return keep_rows(docs, judge_quality, "kept", True)


def keep_clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents; the grades are learned from the labelled ones among ``docs``."""
    ship_package(spark)
    model = train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_rows(docs, toxicity_judge(model), "toxic", False)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_package(spark)
    return drop_near_duplicates(docs, SHINGLE_WORDS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    ship_package(spark)
    phrases = read_phrases(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keep_rows(docs, contamination_judge(phrases), "contaminated", False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left; the tokenizer file is read from TOKENIZER_DIR."""
    ship_package(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_clean_language),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name)
    return docs
