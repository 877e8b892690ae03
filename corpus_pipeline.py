"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables. All but the last return documents with their columns.
``run`` writes each stage's result to shared storage before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.byte_bpe import encode
from cardlake.llm.common import stored
from cardlake.llm.decontaminate import decontaminate
from cardlake.llm.near_duplicates import one_of_each_group
from cardlake.llm.queries import table, vocabulary
from cardlake.llm.suffix_dedup import without_repeated_passages
from cardlake.llm.toxicity import fit_on_labels, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model of the labelled ones."""
    tagger = fit_on_labels(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs, tagger).where("toxicity < 0.5").select(*[f"`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes and more that also start earlier."""
    shorter = without_repeated_passages(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    tokens = encode(docs.select("doc_id", "lang", "source", "text"), vocabulary(), decoded_col="decoded")
    exact = F.coalesce(F.col("text"), F.lit("")).cast("binary") == F.col("decoded")
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
