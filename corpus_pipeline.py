"""From raw documents to encoded training text, one stage after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored as Parquet and
read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm import copies, decontaminate, personal, pieces, toxicity
from ovenlytics.llm.tables import stored
from ovenlytics.sources.tables import table_path

TOXIC = 0.7  # documents with this score or more are rejected


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below ``TOXIC``."""
    tagger = toxicity.train(docs, spark.read.parquet(table_path(folder, "labels")))
    return toxicity.score_toxicity(docs, tagger, keep=docs.columns).where(F.col("score") < TOXIC).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return copies.without_copies(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no text of the benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return personal.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text, beside the documents' other columns."""
    return pieces.encode_texts(docs, keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_copy),
    ("benchmark", remove_benchmark),
    ("personal data", mask_personal),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
