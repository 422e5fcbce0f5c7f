"""Prepares raw documents for training: filter, deduplicate, mask, balance and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the documents of the next stage. Columns that the
stages don't know, whatever their names, are carried along up to the encoding.
Null texts count as empty, and stay. A table without rows gives one without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadline.llm import mixing, personal_data, pieces, queries, simhash, toxicity
from threadline.llm.columns import free_name
from threadline.session import new_workspace
from threadline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose restored text is not toxic."""
    model = queries.toxicity_model(docs, read_table(spark, folder, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.scored(docs, model, name=score).where(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id; one without an id if none has any.

    Ids may be missing or repeated, so every row gets a key of its own, fixed by writing it.
    """
    path, key = f"{new_workspace(spark, 'keyed')}/documents", free_name(docs, "row_key")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = simhash.near_duplicates(keyed, shingle_words=4, radius=4, id_column=key).select(
        F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = keyed.select("doc_id", key).join(groups, key).groupBy("component_id").agg(
        first.alias("first")).select(f"first.{key}")
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with labels in place of personal data."""
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which no source, language or topic outweighs its target."""
    chance = free_name(docs, "probability")
    weighed = queries.with_mixing_probability(docs, chance)
    return weighed.where(mixing.drawn(F.col(chance), "doc_id", "text")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return pieces.encoded(docs, queries.tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", balance_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    work, docs = new_workspace(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
