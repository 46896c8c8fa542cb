"""Streaming ingest, first-arrival dedup, running revenue, watermarked totals, per-batch quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmart.functions.columns import parse_sale_date
from salesmart.operators.dedup import dedup_by_key
from salesmart.operators.quality import (
    DEFAULT_ALLOWED_VALUES,
    DEFAULT_RANGE_RULES,
    PROFILE_COLUMNS,
    allowed_values_spec,
    null_rate_spec,
    range_rules_spec,
    run_checks,
)
from salesmart.plans.ingest import csv_rows
from salesmart.session import path_exists

EPOCH = "epoch"
DELTAS_SCHEMA = "sale_day date, total_revenue double, transaction_count long"


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def ingest_stream(lines: DataFrame, sink: str, checkpoint: str, as_of=None, wait: bool = True) -> StreamingQuery:
    """Load landed CSV lines from a stream into a bronze folder, exactly once.

    ``lines`` streams (file_path, line_no, line) rows; parsing is the batch
    loader's. The file sink's commit log makes every row appear once however
    often the stream is stopped and restarted.
    """
    rows = csv_rows(lines, as_of)
    query = (
        rows.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return _run(query) if wait else query


def read_epochs(spark: SparkSession, path: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """Rows written by the epochs of a foreachBatch sink so far, or those ``before`` one; none before the first.

    The schema is given, because epochs without a row leave no file to infer it from.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df if before is None else df.where(F.col(EPOCH) < F.lit(before))


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    (
        df.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def first_arrivals(batch: DataFrame, seen: DataFrame | None, key: str = "transaction_id", order: str = "row_id") -> DataFrame:
    """Rows of ``batch`` that are the first arrival of their key.

    Within the batch the least ``order`` wins; keys already in ``seen`` are
    dropped. Rows with a NULL key all pass.
    """
    keyed = batch.where(F.col(key).isNotNull())
    firsts = dedup_by_key(keyed, [key], None, tiebreak=[(order, "asc")])
    if seen is not None:
        firsts = firsts.join(seen.select(key), key, "left_anti")
    return firsts.unionByName(batch.where(F.col(key).isNull()))


def dedup_stream(stream: DataFrame, sink: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Pass on only the first arrival of each transaction; NULL ids all pass.

    Each micro-batch is checked against the arrivals of earlier epochs and
    written to its own epoch partition.
    """
    spark = stream.sparkSession

    def each(batch: DataFrame, epoch_id: int) -> None:
        earlier = read_epochs(spark, sink, f"transaction_id string, {EPOCH} long", epoch_id)
        write_epoch(first_arrivals(batch, earlier.where(F.col("transaction_id").isNotNull())), sink, epoch_id)

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return _run(query) if wait else query


def revenue_stream(stream: DataFrame, firsts_sink: str, deltas_sink: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Running daily revenue with each transaction counted once.

    Rows without a transaction id or a readable sale date are ignored. Each
    micro-batch keeps the first arrival of every new transaction, then adds
    its per-day revenue and count to the deltas table; the running totals
    are the sum of the deltas (``daily_revenue_totals``).
    """
    spark = stream.sparkSession
    dated = stream.withColumn("sale_day", parse_sale_date("sale_date")).where(
        F.col("transaction_id").isNotNull() & F.col("sale_day").isNotNull()
    )

    def each(batch: DataFrame, epoch_id: int) -> None:
        seen = read_epochs(spark, firsts_sink, f"transaction_id string, {EPOCH} long", epoch_id)
        firsts = first_arrivals(batch.select("row_id", "transaction_id", "sale_day", "sale_amount"), seen)
        write_epoch(firsts, firsts_sink, epoch_id)
        # The schema is given, because a first batch without a usable row leaves no file to infer it from.
        written = spark.read.schema(firsts.withColumn(EPOCH, F.lit(0).cast("long")).schema).parquet(firsts_sink).where(F.col(EPOCH) == F.lit(epoch_id))
        deltas = written.groupBy("sale_day").agg(
            F.sum("sale_amount").alias("total_revenue"), F.count("*").alias("transaction_count")
        )
        write_epoch(deltas, deltas_sink, epoch_id)

    query = dated.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return _run(query) if wait else query


def daily_revenue_totals(spark: SparkSession, deltas_sink: str) -> DataFrame:
    """The running daily totals so far: the sum of every epoch's deltas."""
    deltas = read_epochs(spark, deltas_sink, DELTAS_SCHEMA)
    return deltas.groupBy(F.col("sale_day").alias("sale_date")).agg(
        F.sum("total_revenue").cast("double").alias("total_revenue"),
        F.sum("transaction_count").cast("long").alias("transaction_count"),
    )


def late_dropping_daily_totals(
    stream: DataFrame, sink: str, checkpoint: str, delay_days: int = 7, wait: bool = True
) -> StreamingQuery:
    """Daily revenue and count that drop rows arriving too far behind the newest sale day.

    The watermark of a micro-batch is the newest sale day seen in earlier
    micro-batches less ``delay_days``; rows of the batch whose sale day is
    before it are dropped and counted. Spark's own event-time watermark only
    promises to keep rows within the delay, not to drop older ones, so the
    rule is applied explicitly: each epoch writes its per-day deltas and a
    one-row mark (newest day so far, rows dropped) to its own partitions, so
    a replayed epoch rewrites rather than repeats them.
    """
    spark = stream.sparkSession
    events = stream.withColumn("sale_day", parse_sale_date("sale_date")).where(F.col("sale_day").isNotNull())
    marks_sink = sink.rstrip("/") + "_marks"

    def each(batch: DataFrame, epoch_id: int) -> None:
        earlier = read_epochs(spark, marks_sink, f"newest_day date, {EPOCH} long", epoch_id)
        newest = earlier.agg(F.max("newest_day")).first()[0]
        late = F.lit(False) if newest is None else F.col("sale_day") < F.date_sub(F.lit(newest), delay_days)
        deltas = (
            batch.where(~late)
            .groupBy("sale_day")
            .agg(F.sum("sale_amount").alias("total_revenue"), F.count("*").alias("transaction_count"))
        )
        write_epoch(deltas, sink, epoch_id)
        mark = batch.agg(
            F.greatest(F.max("sale_day"), F.lit(newest).cast("date")).alias("newest_day"),
            F.count("*").alias("rows"),
            F.count_if(late).alias("dropped"),
        )
        write_epoch(mark, marks_sink, epoch_id)

    query = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return _run(query) if wait else query


def watermarked_daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Per sale day, the totals of the rows the watermarked stream kept."""
    deltas = read_epochs(spark, sink, DELTAS_SCHEMA)
    return deltas.groupBy(F.col("sale_day").alias("sale_date")).agg(
        F.sum("total_revenue").cast("double").alias("total_revenue"),
        F.sum("transaction_count").cast("long").alias("transaction_count"),
    )


def quality_counts_stream(stream: DataFrame, sink: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Null and rule-violation counts for every micro-batch, one report row per check.

    Uses the batch quality checks (one aggregate per micro-batch): nulls of
    the key columns, sale_amount outside 0.01..100000, regions outside the
    allowed list.
    """

    def each(batch: DataFrame, epoch_id: int) -> None:
        specs = [
            null_rate_spec(batch, [c for c in PROFILE_COLUMNS if c in batch.columns]),
            range_rules_spec(batch, DEFAULT_RANGE_RULES),
            allowed_values_spec(batch, DEFAULT_ALLOWED_VALUES),
        ]
        report = run_checks(batch, specs).crossJoin(batch.agg(F.count("*").alias("rows")))
        write_epoch(report, sink, epoch_id)

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return _run(query) if wait else query
