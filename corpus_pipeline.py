"""From raw documents to packed training sequences.

Every stage takes what the one before it kept, written as Parquet in between,
so that a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.common import new_folder, read_table
from reelpulse.llm.mixing import mixed_documents, quality_domains
from reelpulse.llm.packing import pack_documents
from reelpulse.llm.pii import mask_personal_data
from reelpulse.llm.quality import passing_documents
from reelpulse.llm.queries import TARGET_SHARES, tokenizer_file
from reelpulse.llm.simhash import one_per_group


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return one_per_group(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data is replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Poor and toxic text is thinned out to its target share of the words."""
    return mixed_documents(docs, quality_domains(read_table(spark, root, "labels")), TARGET_SHARES)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents are laid out in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("domain mix", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's rows."""
    docs, folder = read_table(spark, root, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
