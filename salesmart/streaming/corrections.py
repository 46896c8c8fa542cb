"""Running daily revenue in which a correction takes the place of a transaction's earlier amount.

Each micro-batch stores what it brings of every transaction: its first sale and its newest
correction. Where that changes which of them counts, the earlier amount is taken back from
its day and the new one added. The least and the greatest of stored values are the same in
whatever order sales and corrections arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.columns import ISO_DATE, parse_date, parse_sale_date
from salesmart.streaming.jobs import EPOCH, read_epochs, write_epoch

# Structs compare field by field, so the least sale is the first and the greatest correction the newest.
_SALE = "struct<row_id: long, day: date, amount: double>"
_CORRECTION = "struct<updated_at: timestamp, update_id: long, day: date, amount: double>"
_BROUGHT = f"transaction_id string, sale {_SALE}, correction {_CORRECTION}, {EPOCH} long"
#: What a micro-batch adds to a day; NaN amounts are counted apart, since no subtraction removes them from a sum.
_CHANGES = "sale_day date, amount double, amounts long, nan_amounts long, transactions long"


def _per_transaction(rows: DataFrame) -> DataFrame:
    return rows.groupBy("transaction_id").agg(F.min("sale").alias("sale"), F.max("correction").alias("correction"))


def _counted(sale: Column, correction: Column) -> Column:
    """The day and amount that count for a transaction."""
    of = lambda row: F.struct(row["day"].alias("day"), row["amount"].alias("amount"))
    return F.when(correction.isNotNull(), of(correction)).when(sale.isNotNull(), of(sale))


def _changes(now: DataFrame, earlier: DataFrame) -> DataFrame:
    """Amounts taken back (``sign`` -1) and added (1) once ``now`` joins what ``earlier`` micro-batches brought."""
    # Only transactions of this micro-batch are looked up; when they are few, the earlier ones are scanned but not shuffled.
    held = _per_transaction(earlier.join(now.select("transaction_id"), "transaction_id", "left_semi"))
    both = now.join(held.withColumnsRenamed({"sale": "old_sale", "correction": "old_correction"}), "transaction_id", "left")
    before = _counted(F.col("old_sale"), F.col("old_correction"))
    # least and greatest skip NULLs, as min and max do.
    after = _counted(F.least("old_sale", "sale"), F.greatest("old_correction", "correction"))
    changed = both.select(before.alias("before"), after.alias("after")).where(~F.col("before").eqNullSafe(F.col("after")))
    signed = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(c)["day"].alias("sale_day"), F.col(c)["amount"].alias("amount")) for sign, c in ((-1, "before"), (1, "after"))])
    return changed.select(F.inline(signed)).where("sale_day IS NOT NULL")


def corrected_revenue_stream(sales: DataFrame, corrections: DataFrame, sink: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Keep daily revenue current while sales and corrections arrive, each as a stream of its own.

    Of a transaction's sales with an id and a readable date the one with the smallest row_id
    counts, unless there is a correction: then the newest one does, on no day if it has no date.
    Each micro-batch writes its changes per day to its own epoch partition of
    ``sink``; ``corrected_revenue_totals`` adds them up. What it brings of each transaction goes to the
    folder ``sink`` with ``_transactions`` added to its name.
    """
    spark, brought = sales.sparkSession, sink.rstrip("/") + "_transactions"
    sale = F.struct("row_id", parse_sale_date("sale_date").alias("day"), F.col("sale_amount").alias("amount")).cast(_SALE)
    correction = F.struct("updated_at", "update_id", parse_date("sale_date", ISO_DATE).alias("day"), F.col("sale_amount").alias("amount")).cast(_CORRECTION)
    events = (
        sales.select("transaction_id", sale.alias("sale"), F.lit(None).cast(_CORRECTION).alias("correction"))
        .where("sale.day IS NOT NULL")
        .union(corrections.select("transaction_id", F.lit(None).cast(_SALE), correction))
        .where("transaction_id IS NOT NULL")
    )

    def each(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(_per_transaction(batch), brought, epoch_id)
        stored = spark.read.schema(_BROUGHT).parquet(brought)
        now = stored.where(F.col(EPOCH) == F.lit(epoch_id)).drop(EPOCH)
        sign, amount = F.col("sign"), F.col("amount")
        per_day = _changes(now, stored.where(F.col(EPOCH) < F.lit(epoch_id))).groupBy("sale_day").agg(
            F.sum(F.when(~F.isnan(amount), sign * amount)).alias("amount"),
            F.sum(F.when(amount.isNotNull(), sign).otherwise(0)).alias("amounts"),
            F.sum(F.when(F.isnan(amount), sign).otherwise(0)).alias("nan_amounts"),
            F.sum(sign).alias("transactions"),
        )
        write_epoch(per_day, sink, epoch_id)

    query = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
    return query


def corrected_revenue_totals(spark: SparkSession, sink: str) -> DataFrame:
    """``sale_date``, ``total_revenue`` and ``transaction_count`` of every day that has a transaction now."""
    days = read_epochs(spark, sink, _CHANGES).groupBy(F.col("sale_day").alias("sale_date")).agg(*[F.sum(c).alias(c) for c in ("amount", "amounts", "nan_amounts", "transactions")])
    total = F.when(F.col("nan_amounts") > 0, F.lit(float("nan"))).when(F.col("amounts") > 0, F.col("amount"))
    return days.where("transactions > 0").select("sale_date", total.alias("total_revenue"), F.col("transactions").alias("transaction_count"))
