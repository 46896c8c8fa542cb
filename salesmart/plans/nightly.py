"""The nightly runs: landed files alone into a new silver, or added to the tables that exist.

Stages run in order and a stage runs only when every earlier stage
succeeded. The result is one summary row per stage that ran.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.gold import note_stale_days, refresh_gold
from salesmart.plans.ingest import (
    BRONZE_LAYER,
    BRONZE_TABLE,
    OPS_LAYER,
    QUARANTINE_LAYER,
    QUARANTINE_TABLE,
    REPLAYED_LINES,
    STORED_SCHEMA,
    bronze_as_sales,
    csv_rows,
    full_load,
    json_rows,
    read_bronze,
    replayed_lines,
    sales_as_bronze,
)
from salesmart.plans.silver import SILVER_COLUMNS, add_bronze_rows, build_silver, read_silver
from salesmart.plans.validate import record_run, sales_report, validate_stored
from salesmart.session import Lakehouse, stage
from salesmart.sources.landed import parse_landed_lines, rejected_lines

log = logging.getLogger(__name__)

STAGE_SCHEMA = "run_id string, stage string, status string, rows_out long, run_status string"

# Rows from one landed file are ordered by file, then line.
FILE_ORDER_TIEBREAK = (("source_file", "desc"), ("line_no", "desc"))


def _ingest(lines: DataFrame, lake: Lakehouse, as_of) -> int:
    full_load(csv_rows(lines, as_of), lake)
    return read_bronze(lake).count()


def _transform(lake: Lakehouse) -> int:
    return read_silver(lake, schema=build_silver(bronze_as_sales(read_bronze(lake)), lake, FILE_ORDER_TIEBREAK, SILVER_COLUMNS)).count()


def _validate(lake: Lakehouse, target_date) -> tuple[bool, int]:
    result = validate_stored(lake, target_date, fail_on_critical=False).select("verdict", "records_checked").first()
    return result["verdict"] == "SUCCESS", int(result["records_checked"])


def run_stages(spark: SparkSession, run_id: str, steps: Sequence[tuple[str, Callable[[], tuple[bool, int]]]]) -> DataFrame:
    """Run the steps in order up to the first that does not succeed; one row per stage that ran.

    A step returns whether it succeeded and its row count. run_status is SUCCESS only when all of them did.
    """
    stages: list[tuple[str, str, int | None]] = []
    for name, step in steps:
        try:
            ok, rows = step()
        except Exception:  # a failed stage is reported, and later stages do not run
            log.exception("stage %s of run %s failed", name, run_id)
            ok, rows = False, None
        stages.append((name, "SUCCESS" if ok else "FAILED", rows))
        if not ok:
            break
    run_ok = len(stages) == len(steps) and all(s[1] == "SUCCESS" for s in stages)
    return spark.createDataFrame([(run_id, n, s, r, "SUCCESS" if run_ok else "FAILED") for n, s, r in stages], STAGE_SCHEMA)


def nightly_run(spark: SparkSession, lines: DataFrame, lake: Lakehouse, run_id: str, as_of, target_date) -> DataFrame:
    """Run ingest, transform and validate over the landed files alone.

    rows_out is the rows written by ingest, the silver rows for transform
    and the rows checked for validate.
    """
    steps = [
        ("ingest", lambda: (True, _ingest(lines, lake, as_of))),
        ("transform", lambda: (True, _transform(lake))),
        ("validate", lambda: _validate(lake, target_date)),
    ]
    return run_stages(spark, run_id, steps)


# A new row beats every stored one of the same date; new rows are ordered by file, then line.
NEW_FILES_FIRST = (("_new", "desc"), *FILE_ORDER_TIEBREAK)
# What silver has taken in: whole files (without a line_no), and single lines that were replayed later.
APPLIED = "silver_loads"
_APPLIED_SCHEMA = "file_path string, line_no int"


def start_from(sales: DataFrame, lake: Lakehouse) -> None:
    """Give the lakehouse its first bronze, silver and gold tables, from sales loaded earlier."""
    bronze = sales_as_bronze(sales)
    full_load(bronze, lake)
    build_silver(sales, lake)
    refresh_gold(lake, everything=True)
    lake.write(bronze.select("file_path", "line_no").distinct(), OPS_LAYER, APPLIED)
    lake.write(lake.spark.createDataFrame([], _APPLIED_SCHEMA), OPS_LAYER, REPLAYED_LINES)


def _rows_for_silver(lake: Lakehouse) -> tuple[DataFrame, DataFrame]:
    """The files and replayed lines that silver lacks, and their bronze rows."""
    bronze = lake.read(BRONZE_LAYER, BRONZE_TABLE, STORED_SCHEMA)
    applied = lake.read(OPS_LAYER, APPLIED, _APPLIED_SCHEMA)
    files = bronze.select("file_path").distinct().join(applied.where("line_no IS NULL"), "file_path", "left_anti")
    lines = replayed_lines(lake).join(applied, ["file_path", "line_no"], "left_anti")
    waiting = stage(files.withColumn("line_no", F.lit(None).cast("int")).unionByName(lines), "waiting-loads")
    files, lines = waiting.where("line_no IS NULL"), waiting.where("line_no IS NOT NULL")
    replayed = bronze.join(lines, ["file_path", "line_no"], "left_semi").join(files, "file_path", "left_anti")
    return waiting, bronze.join(files, "file_path", "left_semi").unionByName(replayed)


def add_new_files(spark: SparkSession, lines: DataFrame, lake: Lakehouse, run_id: str, products: DataFrame, as_of) -> DataFrame:
    """Load the files that bronze lacks, then bring silver, gold and the quality history up to date.

    A file is new while no bronze row names it, and awaits silver until it is noted as applied; so does a line
    that was replayed from quarantine. A run that stopped anywhere is therefore finished by the next one, and a run
    without new files or replayed lines changes nothing.
    """

    def ingest() -> tuple[bool, int]:
        bad = rejected_lines(parse_landed_lines(lines))
        columns = bad.columns
        if lake.exists(QUARANTINE_LAYER, QUARANTINE_TABLE):
            bad = bad.join(lake.read(QUARANTINE_LAYER, QUARANTINE_TABLE, bad.schema).select("file_path").distinct(), "file_path", "left_anti")
        bad = bad.join(replayed_lines(lake), ["file_path", "line_no"], "left_anti")
        lake.write(stage(bad.select(columns), "new-bad-lines"), QUARANTINE_LAYER, QUARANTINE_TABLE, "append")
        known = lake.read(BRONZE_LAYER, BRONZE_TABLE, STORED_SCHEMA).select("file_path").distinct()
        new = lines.join(lines.select("file_path").distinct().join(known, "file_path", "left_anti"), "file_path", "left_semi")
        rows = stage(csv_rows(new, as_of).unionByName(json_rows(new, as_of)), "new-files")
        lake.write(rows, BRONZE_LAYER, BRONZE_TABLE, "append")
        return True, rows.count()

    def transform() -> tuple[bool, int]:
        waiting, rows = _rows_for_silver(lake)
        if waiting.isEmpty():
            return True, 0
        add_bronze_rows(lake, bronze_as_sales(rows), NEW_FILES_FIRST, before_write=lambda days: note_stale_days(lake, days))
        lake.write(waiting, OPS_LAYER, APPLIED, "append")
        return True, rows.count()

    def check() -> tuple[bool, int]:
        return True, record_run(sales_report(read_silver(lake), products, as_of), lake, run_id).count()

    steps = [("ingest", ingest), ("transform", transform), ("gold", lambda: (True, refresh_gold(lake).count())), ("quality", check)]
    return run_stages(spark, run_id, steps)
