"""Incremental load: raw transaction files -> processed transactions, each id stored once.

Raw files land in a folder and are read with Structured Streaming's file
source in arrival order. Every micro-batch is cleaned and validated like
the batch job, reduced to the first-arriving valid record of each id, and
loses the ids that *other* loads already stored. The new rows are written
to a ``load=<name>`` directory of their own in overwrite mode. The name holds
the streaming query's id and the batch number: a retried batch rewrites its
directory with the same rows, and a replay under a new checkpoint writes new
directories and never touches stored rows. The streaming checkpoint records
which files each batch read, so a restart resumes where the last committed
batch ended.

Deduplication across batches is global (an id can reappear years later), so
a watermark would either forget ids or drop late records; the stored table
itself is the memory of seen ids. Each file of a load is in order of its ids, and a
batch reads only what lies in the ranges of ids that it has itself: Parquet's
statistics of files and pages skip the rest. New ids usually follow the old ones, so this is little
more than the transactions that were sent again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cardlake.functions.dates import event_time_utc
from cardlake.operators import cleaning
from cardlake.operators.dedup import keep_first
from cardlake.schemas import PROCESSED_TRANSACTIONS, RAW_TRANSACTIONS, TRANSACTION_COLUMNS

LOAD_COLUMN = "load"
# Stored rows also carry the UTC purchase time, which hourly windows need.
STORED_COLUMNS = [*TRANSACTION_COLUMNS, "event_time"]
STORED_SCHEMA = T.StructType(
    [
        *PROCESSED_TRANSACTIONS.fields,
        T.StructField("event_time", T.TimestampType()),
        T.StructField(LOAD_COLUMN, T.StringType()),
    ]
)


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transaction files as a stream, bound to the declared raw schema."""
    reader = spark.readStream.schema(RAW_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def first_arrivals(raw_batch: DataFrame, compat: bool = False) -> DataFrame:
    """Processed rows of one batch: the first-arriving valid record of each id.

    Earliest ``received_at`` wins; ties keep the smallest row by output
    columns, nulls last.
    """
    typed = cleaning.type_transactions(raw_batch, compat, keep_raw=("date",))
    valid = cleaning.valid_transactions(typed)
    first = keep_first(valid, ["transaction_id"], cleaning.transaction_survivor_order(valid, latest_first=False))
    return first.withColumn("event_time", event_time_utc("raw_date")).drop("raw_date")


def _stored(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(table_dir)
    except AnalysisException:
        return None


def read_processed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The processed transactions stored so far (empty if nothing was loaded)."""
    return read_loads(spark, table_dir).select(*TRANSACTION_COLUMNS)


def read_loads(spark: SparkSession, table_dir: str) -> DataFrame:
    """The same with each row's ``event_time`` and the ``load`` that stored it."""
    stored = _stored(spark, table_dir)
    return spark.createDataFrame([], STORED_SCHEMA) if stored is None else stored


def load_name(spark: SparkSession, batch_id: int) -> str:
    """Name of the running micro-batch: the same when it is retried, another under any other checkpoint."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not query:
        raise RuntimeError("only a streaming query's micro-batch has a load name")
    return f"{query}-{batch_id}"


def id_ranges(ids: DataFrame, most: int = 200, cells: int = 4096) -> list[tuple[int, int]]:
    """At most ``most`` ranges that together hold every value of the one column of ``ids`` but null, leaving out the widest gaps.

    The driver sees one row for each of ``cells`` equal parts of all values at most.
    A gap narrower than such a part is kept in: a condition more would cost every
    stored row more than the gap saves.
    """
    ids = ids.toDF("id").where("id IS NOT NULL")
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return []
    width = (high - low) / cells + 1
    cell = F.floor((F.col("id").cast("double") - float(low)) / width)
    parts = ids.groupBy(cell).agg(F.min("id").alias("low"), F.max("id").alias("high")).orderBy("low").collect()
    gaps = [i for i in range(1, len(parts)) if parts[i]["low"] - parts[i - 1]["high"] >= width]
    gaps.sort(key=lambda i: parts[i - 1]["high"] - parts[i]["low"])
    cuts = [0, *sorted(gaps[: most - 1]), len(parts)]
    return [(parts[a]["low"], parts[b - 1]["high"]) for a, b in zip(cuts, cuts[1:])]


class IncrementalTransactionLoad:
    """``foreachBatch`` handler appending only unseen transaction ids to ``table_dir``."""

    def __init__(self, table_dir: str, compat: bool = False):
        self.table_dir = table_dir.rstrip("/")
        self.compat = compat

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, load_name(batch.sparkSession, batch_id))

    def store(self, batch: DataFrame, load: str) -> None:
        """Write the batch's unseen transactions as ``load``, replacing what an earlier try wrote.

        One exchange by id serves the batch's own copies, the search in the stored
        table and the order of the files. Only the ids are read apart from that.
        """
        unseen, stored = first_arrivals(batch, self.compat), _stored(batch.sparkSession, self.table_dir)
        if stored is not None:
            ids = batch.select("id").persist()  # a batch is read with all its columns each time
            near = [F.col("transaction_id").between(low, high) for low, high in id_ranges(ids, most=20)]
            ids.unpersist()
            near = reduce(lambda a, b: a | b, near, F.lit(False))
            history = stored.where((F.col(LOAD_COLUMN) != load) & near).select("transaction_id")
            unseen = unseen.join(history, "transaction_id", "left_anti")
        in_order = unseen.select(*STORED_COLUMNS).sortWithinPartitions("transaction_id")
        in_order.write.mode("overwrite").parquet(f"{self.table_dir}/{LOAD_COLUMN}={load}")


def start_incremental_load(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compat: bool = False,
) -> StreamingQuery:
    """Start the load; with ``available_now`` it processes what has landed and stops."""
    writer = (
        read_landing(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(IncrementalTransactionLoad(table_dir, compat))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
