"""Clean a table of documents and turn it into token ids, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame.  `run` writes every
stage's result to the shared checkpoint folder and reads it back for the next, so
that no stage is computed twice and lost executors cost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfence.llm import bpe, decontamination, secrets, simhash, toxicity
from skyfence.llm.tables import read_table
from skyfence.session import scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones calls toxic."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train_toxicity(toxicity.training_rows(docs), toxicity.training_rows(labels))
    return toxicity.drop_toxic(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items, and cut runs of over 50 such words from the others."""
    return decontamination.cut_passages(docs, read_table(spark, folder, "benchmark"), drop=True)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace keys, passwords and random strings by a mark."""
    return secrets.redact_secrets(docs, secrets.train_markov(secrets.labelled_strings(docs)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns doc_id, n_tokens and ids."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
