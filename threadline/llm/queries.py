"""The operators applied to the tables of a data folder, one function per job.

Every function takes (spark, folder) and returns one DataFrame. Tokenizer
files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import new_workspace
from ..sources.tables import read_table
from . import divergence, embedding_groups, language, manifest, mixing, personal_data, pieces, secret_scan
from . import simhash, token_files, top_vectors, toxicity, warc


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of every document to binary files and checks them by reading back."""
    work = new_workspace(spark, "token-ids")
    docs = read_table(spark, folder, "documents")
    token_files.tokenized(docs, tokenizer_path("word_bpe_49k.json"), end_id=1).write.parquet(
        f"{work}/tokens")
    token_files.write(spark.read.parquet(f"{work}/tokens"), f"{work}/files")
    return token_files.checksums(token_files.read(spark, f"{work}/files"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document, with digests of its ids and of the decoded text."""
    docs = read_table(spark, folder, "documents")
    coded = pieces.encoded(docs, tokenizer_path("piece_bpe_32k.model"), decode=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, at most four differing bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"),
                        "component_id")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict:
    """Learns spelling from all documents, and toxic words from 20,000 labelled ones outside the held-out fifth."""
    return toxicity.fit(toxicity.labelled_sample(docs, labels.where(~held_out(5, 0)), 20_000), docs)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the labels of the held-out ones."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    found = toxicity.scored(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"),
                        F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def span_report(found: DataFrame, kinds: tuple[str, ...], plain: Column) -> DataFrame:
    """Per document: the number of `plain` spans of each kind, a digest of them, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the open finds, and all spans."""
    found = personal_data.found(read_table(spark, folder, "documents"))
    return span_report(found, personal_data.KINDS, F.filter("spans", lambda s: ~s.disguised))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those with a known form, and all spans."""
    found = secret_scan.found(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    formed = F.filter("spans", lambda s: s.kind != "random")
    return span_report(found, secret_scan.KINDS[:3], formed)


#: Wanted shares of all tokens. The largest source counts as one of twenty; what is not named divides the rest.
MIXTURE = {"source": {"src0": 0.05}, "lang": {"en": 0.5}, "topic": {"prose": 0.8}}


def with_mixing_probability(docs: DataFrame, name: str = "probability") -> DataFrame:
    """Documents with the probability that brings source, language and topic to their shares in `MIXTURE`.

    The documents name no topic, so the form of a text stands in for it.
    """
    text = F.col("text")
    return mixing.with_probability(docs, {
        "source": F.col("source"), "lang": F.col("lang"), "topic": mixing.text_form(text)},
        mixing.token_count(text), targets=MIXTURE, name=name)


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its token count, its probability in the mixture and whether it is drawn."""
    docs = with_mixing_probability(read_table(spark, folder, "documents"))
    return docs.select("doc_id", "source", "lang", mixing.text_form(F.col("text")).alias("topic"),
                       mixing.token_count(F.col("text")).alias("n_tokens"), "probability",
                       mixing.drawn(F.col("probability"), "doc_id", "text").alias("drawn"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from at most 5,000 others of each language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = docs.where(~held_out(4, 2)).where("lang is not null and text is not null").select("doc_id", "lang").withColumn(
        "place", place).where("place <= 5000").select("doc_id").distinct()
    model = language.fit(docs.join(chosen, "doc_id"))
    return language.identified(docs, model).select(
        "doc_id", F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"), "lang_pred", "score")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC files and lists the records found when reading them back."""
    work = f"{new_workspace(spark, 'warc')}/files"
    warc.write(read_table(spark, folder, "pages"), work)
    return warc.read(spark, work, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups among all embeddings with a cosine of 0.9 or more."""
    return embedding_groups.near_groups(read_table(spark, folder, "embeddings"), threshold=0.9)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_vectors.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each one apart."""
    return divergence.audit(read_table(spark, folder, "documents"), new_workspace(spark, "divergence"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in the table's Merkle manifest, and whether its proof holds.

    In one document of five, capital letters are made small first, which the proof must notice.
    """
    text = manifest.in_ascii_lower_case(F.col("text"))
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, text)
    found = manifest.proofs(read_table(spark, folder, "documents"), new_workspace(spark, "manifest"), altered=tampered)
    root = manifest.folded(F.col("altered_leaf"), F.col("steps"))
    return found.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("steps")).alias("proof_sha256"),
                        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
