"""Documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before has kept and
the folder of tables, and returns the documents it keeps; the last one returns
packed sequences.  :func:`run` writes the result of every stage as Parquet in
the shared folder and reads it back for the next, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.llm import languages, near_duplicates, packing, secrets, toxicity
from vicinity.session import scratch_path

#: Documents count as near-duplicates from this overlap of their shingles on.
NEAR_DUPLICATE_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts without letters and those that no language's model knows."""
    found = languages.identify(docs, languages.learn_languages(docs))
    return found.where("language.known").select(*docs.columns)


def keep_harmless(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that are more likely toxic than not."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs, NEAR_DUPLICATE_PERCENT)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put a mark in place of every secret and count characters anew; all documents stay."""
    ratios = secrets.train_ratios(secrets.labelled_samples(docs))
    clean = secrets.redact(secrets.find_secrets(docs, ratios))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of tokens."""
    return packing.pack_documents_with(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", keep_harmless),
    ("near-duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
