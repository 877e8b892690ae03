"""Allow and block urls by host and path rules.

A rule ``(host, path)`` covers its host, all subdomains of that host and
every path that starts with its path. Each url is expanded into the strings
"host suffix + path prefix" that a rule could have, these are joined with
the rules on a short hash, and the full digest then confirms each match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import lower_ascii

HASH_CHARS = 8


def url_parts(urls: DataFrame, url_col: str) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    return urls.withColumns(
        {"host": lower_ascii(F.regexp_extract(url, pattern, 1)), "path": F.regexp_extract(url, pattern, 2)}
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per input row: ``(<id_col>, host, path, rule, verdict)``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting rule
    wins; of rules with equal length the one with the longer host, then the
    smaller verdict text. Without a fitting rule ``rule`` is null and
    ``verdict`` is ``default``. Rules with a null host or path never fit. Null
    ids, null urls and repeated rows are kept; other columns are not read.

    Only the rule lengths that occur are expanded, so a url yields few
    expressions however deep its path is. Rows are regrouped by their own
    values, so equal rows merge before the shuffle.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        lower_ascii(F.col("host")).alias("host"), "path", "verdict"
    )
    lengths = rules.agg(
        F.collect_set(F.size(F.split("host", "[.]"))).alias("labels"), F.collect_set(F.length("path")).alias("paths")
    ).first()
    digests = rules.select(
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"),
            F.length("host").alias("host_size"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
    ).withColumn("hash", F.substring("rule_digest", 1, HASH_CHARS))

    urls = url_parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url")
    as_array = lambda values: f"array({', '.join(map(str, sorted(values)))})"
    expressions = F.expr(
        f"""flatten(transform(
            filter({as_array(lengths['labels'])}, k -> host != '' AND k <= size(split(host, '[.]'))),
            k -> transform(
                filter({as_array(lengths['paths'])}, n -> n <= length(path)),
                n -> sha2(concat(substring_index(host, '.', -k), substring(path, 1, n)), 256))))"""
    )
    # The leading null stands for the row itself: it matches no rule and counts equal rows.
    digest = F.explode(F.concat(F.array(F.lit(None).cast("string")), expressions.cast("array<string>")))
    expanded = urls.withColumn("digest", digest).withColumn("hash", F.substring("digest", 1, HASH_CHARS))
    judged = (
        expanded.join(digests, "hash", "left")
        .groupBy("id", "url", "host", "path")
        .agg(
            F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("found"))).alias("found"),
            F.count(F.when(F.col("digest").isNull(), 1)).alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    )
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
