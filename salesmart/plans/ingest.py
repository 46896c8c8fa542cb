"""Loading landed files into bronze: full, by date, by modification time.

Every load parses with the explicit landed-sales schema and stamps rows with
the load time. Writes are idempotent by construction: a full load replaces
the table, a date load replaces only its date partition (dynamic partition
overwrite), and an incremental load writes each batch under its own batch
partition whose bounds are recorded before the write and committed after
it, so a stopped run redoes exactly the same batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesmart.functions.columns import ISO_DATE, parse_date
from salesmart.session import Lakehouse, Scratch, scratch_path, stage
from salesmart.sources.landed import (
    BRONZE_SCHEMA,
    _suffix,
    file_manifest,
    files_modified_between,
    lines_of,
    loaded_rows,
    parse_csv_by_header,
    parse_csv_lines,
    parse_json_lines,
    parse_landed_lines,
    parse_repaired_lines,
    rejected_lines,
    sound_lines,
)

BRONZE_LAYER = "bronze"
BRONZE_TABLE = "sales"
BY_DATE_TABLE = "sales_by_date"
INCREMENTAL_TABLE = "sales_incremental"
QUARANTINE_LAYER = "quarantine"
QUARANTINE_TABLE = "bad_lines"
OPS_LAYER = "ops"
# The lines that a replay took from quarantine into bronze.
REPLAYED_LINES = "replayed_lines"

# Bronze as a lakehouse keeps it: landed rows have a file and line, sales loaded before that a file and row_id.
STORED_SCHEMA = StructType([*BRONZE_SCHEMA.fields, StructField("row_id", LongType(), True)])


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of '.csv' files only (case-sensitive)."""
    return lines.where(_suffix(F.col("file_path"), [".csv"]))


def json_lines(lines: DataFrame) -> DataFrame:
    """Lines of '.json' files only."""
    return lines.where(_suffix(F.col("file_path"), [".json"]))


def csv_rows(lines: DataFrame, as_of=None) -> DataFrame:
    """Bronze rows from the lines of landed CSV files."""
    return loaded_rows(parse_csv_lines(csv_lines(lines)), as_of)


def json_rows(lines: DataFrame, as_of=None) -> DataFrame:
    """Bronze rows from the lines of landed JSON-lines files."""
    return loaded_rows(parse_json_lines(json_lines(lines)), as_of)


def read_bronze(lake: Lakehouse, table: str = BRONZE_TABLE) -> DataFrame:
    return lake.read(BRONZE_LAYER, table, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())


def replayed_lines(lake: Lakehouse) -> DataFrame:
    """``file_path`` and ``line_no`` of every line that a replay has loaded so far."""
    schema = "file_path string, line_no int"
    if not lake.exists(OPS_LAYER, REPLAYED_LINES):
        return lake.spark.createDataFrame([], schema)
    return lake.read(OPS_LAYER, REPLAYED_LINES, schema).distinct()


def full_load(rows: DataFrame, lake: Lakehouse, table: str = BRONZE_TABLE) -> str:
    """Replace the bronze table's rows (and its folder, created if missing)."""
    return lake.write(rows, BRONZE_LAYER, table, "overwrite")


def write_quarantine(lines: DataFrame, lake: Lakehouse, table: str = QUARANTINE_TABLE) -> DataFrame:
    """Store every landed line that does not load, with its reason, and return the stored table."""
    bad = rejected_lines(parse_landed_lines(lines))
    lake.write(bad, QUARANTINE_LAYER, table, "overwrite")
    return lake.read(QUARANTINE_LAYER, table, bad.schema)


#: Begins the reason of a quarantined file; its row has no line.
DAMAGED = "damaged file"


def load_sound_files(files: DataFrame, lake: Lakehouse, as_of=None, table: str = BRONZE_TABLE, quarantine: str = QUARANTINE_TABLE) -> DataFrame:
    """Load whole landed files (``file_path``, ``content``) into bronze although some are damaged.

    A damaged file adds nothing to bronze and one row to quarantine, with its path and what
    is wrong with it, so that a sound copy sent later loads without repeats. Lines of sound
    files that do not parse are quarantined as usual. Returns per file its ``status`` ('loaded' or 'damaged')
    and ``rows_loaded``.
    """
    with Scratch(lake.spark, "sound-files") as scratch:
        # One reading decides for both tables, even if a file is replaced meanwhile.
        lines = scratch.stage(sound_lines(files))
        parsed = parse_landed_lines(lines.where("damage IS NULL"))
        lake.write(loaded_rows(parsed, as_of), BRONZE_LAYER, table)
        whole = lines.where("damage IS NOT NULL").select("file_path", "line_no", "line", F.concat(F.lit(f"{DAMAGED}: "), "damage").alias("reason"))
        lake.write(rejected_lines(parsed).unionByName(whole), QUARANTINE_LAYER, quarantine)
    loaded = read_bronze(lake, table).groupBy("file_path").agg(F.count("*").alias("_n"))
    bad = lake.read(QUARANTINE_LAYER, quarantine, whole.schema).where(F.col("reason").startswith(DAMAGED)).select("file_path", F.lit("damaged").alias("_status"))
    report = files.select("file_path").join(loaded, "file_path", "left").join(bad, "file_path", "left")
    return report.select("file_path", F.coalesce("_status", F.lit("loaded")).alias("status"), F.coalesce("_n", F.lit(0)).alias("rows_loaded"))


def replay_quarantine(lake: Lakehouse, as_of=None, table: str = BRONZE_TABLE, quarantine: str = QUARANTINE_TABLE) -> DataFrame:
    """Load the quarantined lines whose numbers are merely written badly; the others stay in quarantine.

    Returns every quarantined line with its ``outcome`` ('recovered' or 'dead') and the row it gave. A line that bronze
    already holds is not added again, so a replay that was stopped half-way can be repeated.
    Recovered lines are noted, so that the next nightly run brings them to silver and does not quarantine them again.
    """
    held = lake.read(QUARANTINE_LAYER, quarantine, "file_path string, line_no int, line string, reason string")
    # The outcome outlives the quarantine table it was read from.
    replayed = stage(parse_repaired_lines(held.withColumnRenamed("reason", "_reason")), "replay")
    recovered = loaded_rows(replayed, as_of)
    if lake.exists(BRONZE_LAYER, table):
        recovered = recovered.join(read_bronze(lake, table), ["file_path", "line_no"], "left_anti")
    lake.write(recovered.select(BRONZE_SCHEMA.fieldNames()), BRONZE_LAYER, table, "append")
    good = replayed.where("reason IS NULL").select("file_path", "line_no")
    lake.write(good, OPS_LAYER, REPLAYED_LINES, "append")
    with Scratch(lake.spark, "dead-lines") as scratch:
        lake.write(scratch.stage(held.join(good, ["file_path", "line_no"], "left_anti").select(held.columns)), QUARANTINE_LAYER, quarantine)
    return replayed.withColumn("outcome", F.when(F.col("reason").isNull(), "recovered").otherwise("dead"))


def load_with_metrics(
    lines: DataFrame,
    listing: DataFrame,
    lake: Lakehouse,
    as_of=None,
) -> dict:
    """Full load of all CSV files, measured while it runs.

    The row count is observed on the write itself (no second pass). Files count
    if they have lines; their sizes come from the listing, and an unlisted one adds none.
    """
    files = csv_lines(lines).select(F.col("file_path").alias("path")).distinct()
    sizes = listing.groupBy("path").agg(F.max("size_bytes").alias("size_bytes"))
    rows = csv_rows(lines, as_of)
    seen = Observation("ingest")
    observed = rows.observe(seen, F.count(F.lit(1)).alias("records"))
    started = time.perf_counter()
    full_load(observed, lake)
    duration = max(time.perf_counter() - started, 1e-6)
    records = int(seen.get["records"])
    size = files.join(sizes, "path", "left").agg(F.count("*").alias("n"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("b")).first()
    return {
        "files_processed": int(size["n"]),
        "records_ingested": records,
        "total_size_mb": round(int(size["b"]) / 1048576.0, 2),
        "duration_seconds": float(duration),
        "records_per_second": records / duration,
    }


def load_by_header(lines: DataFrame, lake: Lakehouse, as_of=None, table: str = "sales_by_header") -> DataFrame:
    """Load CSV files with differing headers into one bronze table, values matched to columns by name.

    Columns new to the sales files are added to the table as text. Returns the stored table.
    """
    parsed = parse_csv_by_header(csv_lines(lines))
    added = [c for c in parsed.columns if c not in BRONZE_SCHEMA.fieldNames() and c not in ("line", "reason")]
    rows = parsed.where("reason IS NULL").withColumn("ingestion_timestamp", F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp"))
    rows = rows.select(*BRONZE_SCHEMA.fieldNames(), *added)
    lake.write(rows, BRONZE_LAYER, table)
    return lake.read(BRONZE_LAYER, table, rows.schema)


def dated_rows(rows: DataFrame) -> DataFrame:
    """Rows whose sale_date text is a real yyyy-MM-dd date, the partitions of a dated bronze."""
    return rows.where(parse_date("sale_date", ISO_DATE).isNotNull())


def load_date(rows: DataFrame, lake: Lakehouse, target_date: str | dt.date, table: str = BY_DATE_TABLE) -> None:
    """Replace one sale date's partition of the dated bronze table.

    A row belongs to the date when its sale_date text equals the date in
    yyyy-MM-dd exactly. Other partitions are untouched; reloading a date
    replaces its rows, never adds to them, and empties it when no row is left.
    """
    day = target_date.isoformat() if isinstance(target_date, dt.date) else str(target_date)
    today = rows.where(F.col("sale_date") == F.lit(day))
    with Scratch(lake.spark, "load-date") as scratch:
        lake.replace_partitions(scratch.stage(today), BRONZE_LAYER, table, "sale_date", [day])


def load_dates(rows: DataFrame, lake: Lakehouse, table: str = BY_DATE_TABLE) -> None:
    """Replace the partition of every valid date present in ``rows`` at once."""
    lake.write(dated_rows(rows), BRONZE_LAYER, table, "overwrite", ["sale_date"], dynamic=True)


def read_dated_bronze(lake: Lakehouse, table: str = BY_DATE_TABLE) -> DataFrame:
    return lake.read(BRONZE_LAYER, table, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())


_DONE_SCHEMA = "run_date string, finished_at timestamp"


def _done_dates(lake: Lakehouse, name: str) -> set[str]:
    if not lake.exists(OPS_LAYER, name):
        return set()
    return {r["run_date"] for r in lake.read(OPS_LAYER, name, _DONE_SCHEMA).select("run_date").distinct().collect()}


def backfill(
    rows: DataFrame,
    lake: Lakehouse,
    start: dt.date,
    end: dt.date,
    on_date_done: Callable[[dt.date], None] | None = None,
    table: str = BY_DATE_TABLE,
    journal: str = "backfill_done",
) -> list[dt.date]:
    """Run the date load for each day from ``start`` to ``end`` in order, resumably.

    The landed rows of the whole range are parsed once and staged under the
    checkpoint folder partitioned by date, so each daily step reads only its
    own partition. Each finished date is journaled; a new run skips
    journaled dates and carries on from the first unfinished one. Returns
    the dates loaded by this run.
    """
    spark = lake.spark
    done = _done_dates(lake, journal)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    todo = [d for d in days if d.isoformat() not in done]
    if not todo:
        return []
    in_range = dated_rows(rows).where(F.col("sale_date").between(F.lit(start.isoformat()), F.lit(end.isoformat())))
    staged_path = scratch_path(spark, "backfill")
    in_range.hint("rebalance", "sale_date").write.partitionBy("sale_date").parquet(staged_path)
    staged = spark.read.schema(BRONZE_SCHEMA).parquet(staged_path).select(*BRONZE_SCHEMA.fieldNames())
    loaded = []
    for day in todo:
        load_date(staged.where(F.col("sale_date") == F.lit(day.isoformat())), lake, day, table)
        spark.createDataFrame([(day.isoformat(), dt.datetime.now(dt.timezone.utc))], _DONE_SCHEMA).write.mode("append").parquet(
            lake.path(OPS_LAYER, journal)
        )
        loaded.append(day)
        if on_date_done is not None:
            on_date_done(day)
    return loaded


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


_STATE_SCHEMA = "batch_id string, since timestamp, until timestamp, status string, recorded_at timestamp"


def _state(lake: Lakehouse, name: str) -> list:
    if not lake.exists(OPS_LAYER, name):
        return []
    return lake.read(OPS_LAYER, name, _STATE_SCHEMA).collect()


def _record(lake: Lakehouse, name: str, batch_id: str, since, until, status: str) -> None:
    lake.spark.createDataFrame(
        [(batch_id, since, until, status, dt.datetime.now(dt.timezone.utc))], _STATE_SCHEMA
    ).write.mode("append").parquet(lake.path(OPS_LAYER, name))


def last_processed(lake: Lakehouse, state: str = "load_state"):
    """The stored last processed modification time, or None before the first load."""
    committed = [r for r in _state(lake, state) if r["status"] == "committed"]
    return max((r["until"] for r in committed), default=None)


def load_since(
    lines: DataFrame,
    listing: DataFrame,
    lake: Lakehouse,
    initial_since: dt.datetime | str,
    as_of=None,
    prefix: str = "landing/sales/",
    table: str = INCREMENTAL_TABLE,
    state: str = "load_state",
    before_commit: Callable[[str], None] | None = None,
) -> str | None:
    """Append the rows of CSV files modified strictly after the last processed time.

    The first run starts from ``initial_since``. A batch's bounds (since,
    until] are journaled as pending before its rows are written under their
    own batch partition, and committed after; the committed ``until`` is the
    greatest modification time of the batch's files. A run that finds a
    pending batch redoes exactly that batch, overwriting its partition, so a
    stop at any point loses and repeats nothing. Returns the batch id, or
    None when nothing new arrived.
    """
    records = _state(lake, state)
    committed = {r["batch_id"] for r in records if r["status"] == "committed"}
    pending = [r for r in records if r["status"] == "pending" and r["batch_id"] not in committed]
    manifest = file_manifest(listing, prefix, [".csv"])
    if pending:
        batch = pending[-1]
        batch_id, since, until = batch["batch_id"], batch["since"], batch["until"]
    else:
        since = last_processed(lake, state)
        if since is None:
            since = initial_since
        since_col = F.lit(since).cast("timestamp")
        until = manifest.where(F.col("modified_at") > since_col).agg(F.max("modified_at")).first()[0]
        if until is None:
            return None
        since = _as_datetime(since)
        batch_id = hashlib.sha1(f"{since.isoformat()}|{until.isoformat()}".encode()).hexdigest()[:16]
        _record(lake, state, batch_id, since, until, "pending")
    files = manifest.where(
        (F.col("modified_at") > F.lit(since).cast("timestamp")) & (F.col("modified_at") <= F.lit(until).cast("timestamp"))
    )
    rows = csv_rows(lines_of(lines, files), as_of).withColumn("batch_id", F.lit(batch_id))
    lake.write(rows, BRONZE_LAYER, table, "overwrite", ["batch_id"], dynamic=True)
    if before_commit is not None:
        before_commit(batch_id)
    _record(lake, state, batch_id, since, until, "committed")
    return batch_id


def read_incremental(lake: Lakehouse, table: str = INCREMENTAL_TABLE) -> DataFrame:
    """All rows loaded so far; none before the first load that found a file."""
    schema = StructType([*BRONZE_SCHEMA.fields, StructField("batch_id", StringType(), True)])
    if not lake.exists(BRONZE_LAYER, table):
        return lake.spark.createDataFrame([], BRONZE_SCHEMA)
    return lake.read(BRONZE_LAYER, table, schema).select(*BRONZE_SCHEMA.fieldNames())


def rows_between(lines: DataFrame, listing: DataFrame, start, end, as_of=None, prefix: str = "landing/sales/") -> DataFrame:
    """Bronze rows of the CSV files modified within [start, end]; nothing else is read."""
    files = files_modified_between(file_manifest(listing, prefix, [".csv"]), start, end)
    return csv_rows(lines_of(lines, files), as_of)


def bronze_as_sales(bronze: DataFrame) -> DataFrame:
    """Bronze loaded from files in the layout of loaded sale records.

    ``source_file`` is the landed file and ``ingested_at`` the load time.
    Landed rows have no load sequence number, so (file, line) orders them.
    """
    return bronze.select(
        (F.col("row_id") if "row_id" in bronze.columns else F.lit(None).cast("long")).alias("row_id"),
        "transaction_id",
        "sale_date",
        "customer_id",
        "product_id",
        "store_id",
        "sale_amount",
        "quantity",
        "region",
        "discount",
        F.col("file_path").alias("source_file"),
        F.col("ingestion_timestamp").alias("ingested_at"),
        "line_no",
    )


def sales_as_bronze(sales: DataFrame) -> DataFrame:
    """Sale records loaded earlier in the layout of stored bronze, the reverse of ``bronze_as_sales``."""
    renamed = sales.withColumnsRenamed({"source_file": "file_path", "ingested_at": "ingestion_timestamp"})
    return renamed.withColumn("line_no", F.lit(None).cast("int")).select(*STORED_SCHEMA.fieldNames())
