"""From raw documents to encoded training text, in stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.bpe import encode
from caisse.llm.mixing import mixed_documents
from caisse.llm.ngram_join import one_per_component
from caisse.llm.quality import KEEP_PROBABILITY, fit_quality, graded, rate_documents
from caisse.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely to earn the best grade, by a model fitted on the rated ones."""
    model = fit_quality(docs, graded(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return rate_documents(spark, docs, model).where(F.col("tail") >= KEEP_PROBABILITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_component(spark, docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their shares."""
    return mixed_documents(spark, docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode(spark, docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_weights),
    ("BPE encoding and decoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
