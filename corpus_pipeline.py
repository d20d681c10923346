"""Turns a table of documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept and returns
a DataFrame; ``run`` stores every step's result in the shared folder before the next one reads it.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cantera.llm.exact_dedup import exact_duplicates
from cantera.llm.language import fit_language_model, in_known_language
from cantera.llm.mixing import mixed_documents
from cantera.llm.near_join import near_groups
from cantera.llm.packing import pack
from cantera.llm.tables import match_keys, settled, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents whose text is clearly in one of the languages that the labels name."""
    return in_known_language(docs, fit_language_model(docs))


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those whose texts are equal but for white space."""
    return exact_duplicates(docs).where("kept").select("doc.*")


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    groups = near_groups(docs)
    return match_keys(docs, stored(groups.where("doc_id <> component_id").select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes words of every source in proportion to its weight, some of them twice."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of equal length."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal),
    ("near duplicates", one_of_similar),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(spark, partial(stage, spark, docs, sf_dir))
    return docs
