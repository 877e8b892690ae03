"""Runnable corpus jobs: each reads whole tables from a folder and reports what its operator found.

Each function takes the session and the folder that holds the tables as
``<table>.parquet``. Texts, spans and files stay with the operators; the jobs
return identifiers, counts and digests that are small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.byte_bpe import encode, read_ranks
from cardlake.llm.chat_template import format_conversations, read_back
from cardlake.llm.chunk_dedup import without_repeated_chunks
from cardlake.llm.decontaminate import contamination
from cardlake.llm.language_id import fit_on_documents, identify_language
from cardlake.llm.main_text import extract_main_text
from cardlake.llm.near_duplicates import near_duplicates
from cardlake.llm.nearest import nearest
from cardlake.llm.periodic_runs import periodic_runs
from cardlake.llm.suffix_dedup import repeated_passages
from cardlake.llm.toxicity import fit_on_labels, score_toxicity
from cardlake.llm.url_rules import judge_urls
from cardlake.llm.whitening import whiten

#: Sections that are wanted or unwanted, as (host, path, verdict).
SECTION_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the many-language vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return judge_urls(table(spark, folder, "pages"), spark.sql(SECTION_RULES))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("positions").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("positions") > 0).alias("contaminated"),
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector, searched in all of them."""
    return nearest(table(spark, folder, "embeddings"), "id % 20 = 0", k=20)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    docs = encode(table(spark, folder, "documents").select("doc_id", "text"), vocabulary(), decoded_col="decoded")
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: at least 80 % of the pair's four-word shingles in common."""
    return near_duplicates(table(spark, folder, "documents"), size=4, similarity=0.8)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes that start earlier, and a digest of what remains."""
    found = repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), length=100)
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(spans, 0L, (sum, s) -> sum + s.stop - s.start)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Size of every formatted conversation, with digests of the turns and learned text read back from it."""
    read = read_back(format_conversations(turns))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"), 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents never teaches the model and shows how good it is."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(5) == 0
    tagger = fit_on_labels(docs, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents never teaches the models and shows how good they are."""
    docs = table(spark, folder, "documents")
    held_out = fold(3) == 1
    languages = fit_on_documents(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), languages, reject=False).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def chunk_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and which bytes were removed."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_chunks(docs).select("doc_id", F.size("removed_spans").alias("n_removed_spans"), "removed_spans", "text")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the eight directions of largest variance; ``deviation`` is null where it exceeds a long."""
    found = whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"), components=8)
    return found.select(
        "vec_id", F.col("component").cast("int"), "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page and its length."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and digests of all runs and of the text without repetitions."""
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS before, -r.period AS shorter)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
