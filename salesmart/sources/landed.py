"""Landed sales files: listing, selection and line-level parsing.

A landed file is handled as its lines (``file_path``, ``line_no``,
``line``): that is the unit of loading, the unit of rejection, and the key
that makes a reload idempotent. ``read_landed_lines`` builds that frame from
real files; tables that already hold landed lines are used as they are.

Parsing is a fixed, explicit schema applied by Spark's own expressions
(``split``, ``from_json``, regular expressions and ``try_cast``), so it runs
in generated code on every executor and never infers types. Each line gets
either a typed row or a rejection ``reason``; the two outcomes partition the
input exactly.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from salesmart.functions.columns import SALES_COLUMNS
from salesmart.session import path_exists, stage

# The header line every landed CSV sales file starts with.
CSV_HEADER = ",".join(SALES_COLUMNS)

NUMERIC_COLUMNS = {"sale_amount": DoubleType(), "quantity": LongType(), "discount": DoubleType()}

# The typed landed sale: the nine file columns.
SALE_LINE_SCHEMA = StructType(
    [StructField(c, NUMERIC_COLUMNS.get(c, StringType()), True) for c in SALES_COLUMNS]
)

BRONZE_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), True),
        StructField("line_no", IntegerType(), True),
        *SALE_LINE_SCHEMA.fields,
        StructField("ingestion_timestamp", TimestampType(), True),
    ]
)

LINES_SCHEMA = "file_path string, line_no int, line string"

QUARANTINE_COLUMNS = ["file_path", "line_no", "line", "reason"]

# A plain decimal number, optionally signed and with an exponent, or NaN.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_BLANK = r"^ *$"
# One JSON object and nothing after it.
_OBJECT = r"(?s)^\s*\{.*\}\s*$"
# A key whose value may be one of the words that stand for numbers (NaN, Infinity), written as a string.
_QUOTED_WORD = r'"(sale_amount|discount)"\s*:\s*"[+-]?[A-Za-z]'


def _double_field(f: Column) -> tuple[Column, Column]:
    ok = f.isNull() | f.rlike(_DECIMAL) | (f == F.lit("NaN"))
    return ok, F.when(ok, f.try_cast("double"))


def _long_field(f: Column) -> tuple[Column, Column]:
    value = F.when(f.rlike(_INTEGER), f.try_cast("long"))
    return f.isNull() | value.isNotNull(), value


def parse_csv_lines(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Parse CSV data lines into typed sales columns plus a rejection ``reason``.

    The first ``header_lines`` lines of each file are skipped. A line is
    split on every comma (no quoting) and must give exactly nine fields;
    empty fields are NULL, text is kept exactly, amounts and discounts must
    be plain numbers or ``NaN`` and quantity a whole number. ``reason`` is
    NULL for a loaded line, else 'blank', 'field_count' or 'bad_number'.
    """
    data = lines.where(F.col("line_no") > header_lines)
    fields = F.split(F.col("line"), ",", -1)
    return _typed_lines(data, {c: fields.getItem(i) for i, c in enumerate(SALES_COLUMNS)}, F.size(fields) == len(SALES_COLUMNS))


def _typed_lines(data: DataFrame, fields: dict[str, Column], complete: Column, others: Sequence[str] = ()) -> DataFrame:
    """Typed sales columns, ``others`` as text, and the ``reason`` of lines that don't load, from the text of each field."""
    raw = {c: F.nullif(field, F.lit("")) for c, field in fields.items()}
    amount_ok, amount = _double_field(raw["sale_amount"])
    discount_ok, discount = _double_field(raw["discount"])
    quantity_ok, quantity = _long_field(raw["quantity"])
    reason = (
        F.when(F.col("line").isNull() | F.col("line").rlike(_BLANK), F.lit("blank"))
        .when(~complete, F.lit("field_count"))
        .when(~(amount_ok & discount_ok & quantity_ok), F.lit("bad_number"))
    )
    typed = {**raw, "sale_amount": amount, "quantity": quantity, "discount": discount}
    return data.select(
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        reason.alias("reason"),
        *[F.when(reason.isNull(), typed[c]).cast(SALE_LINE_SCHEMA[c].dataType).alias(c) for c in SALES_COLUMNS],
        *[F.when(reason.isNull(), raw[c]).alias(c) for c in others],
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """``file_path`` and ``header`` (its column names) of every file that has a first line."""
    first = lines.where(F.col("line_no") == 1).groupBy("file_path").agg(F.min("line").alias("_line"))
    return first.select("file_path", F.split("_line", ",", -1).alias("header"))


def parse_csv_by_header(lines: DataFrame) -> DataFrame:
    """Parse CSV lines whose values stand under their own file's header, whatever its order.

    As ``parse_csv_lines``, but a column that a file lacks is NULL in its rows, and every column that is new
    to the sales table is added as text. Lines must have as many fields as their header. Files without a header give no row.
    """
    headers = header_lines(lines)
    # Column names only: as many as the widest table has, whatever the number of files.
    names = headers.select(F.explode("header").alias("c")).distinct().where(~F.col("c").isin(SALES_COLUMNS) & (F.col("c") != "")).orderBy("c")
    others = [r["c"] for r in names.collect()]
    data = lines.where(F.col("line_no") > 1).join(headers, "file_path")
    fields = F.split("line", ",", -1)
    named = {c: F.get(fields, F.array_position("header", F.lit(c)).cast("int") - 1) for c in [*SALES_COLUMNS, *others]}
    return _typed_lines(data, named, F.size(fields) == F.size("header"), others)


#: Types of landed columns from the narrowest to the widest.
INFERRED_TYPES = ("void", "bigint", "double", "string")


def infer_types(lines: DataFrame) -> DataFrame:
    """The narrowest type of every column of every CSV file, and the widest over all files of that name.

    Columns: file_path, position (from 1), column_name, inferred_type, text_values (values that are no
    number) and table_type. Lines with more or fewer fields than their header are left out. One pass counts values per
    file, number of fields and position, so only these counts meet the headers.
    """
    value = F.col("value")
    whole = value.rlike(_INTEGER) & value.try_cast("long").isNotNull()
    number = value.rlike(_DECIMAL) | (value == "NaN")
    split = lines.where(F.col("line_no") > 1).select("file_path", F.split("line", ",", -1).alias("_f"))
    counts = (
        split.select("file_path", F.size("_f").alias("fields"), F.posexplode("_f").alias("at", "value"))
        .where(value != "")
        .groupBy("file_path", "fields", "at")
        .agg(F.count_if(~number).alias("texts"), F.max(F.when(~number, 3).when(~whole, 2).otherwise(1)).alias("kind"))
    )
    columns = header_lines(lines).select("file_path", F.size("header").alias("fields"), F.posexplode("header").alias("at", "column_name"))
    found = columns.join(counts, ["file_path", "fields", "at"], "left").withColumn("kind", F.coalesce("kind", F.lit(0)))
    widest = found.groupBy("column_name").agg(F.max("kind").alias("widest"))
    name = lambda kind: F.get(F.array(*[F.lit(t) for t in INFERRED_TYPES]), F.col(kind))
    return found.join(widest, "column_name").select(
        "file_path",
        (F.col("at") + 1).alias("position"),
        "column_name",
        name("kind").alias("inferred_type"),
        F.coalesce("texts", F.lit(0)).cast("long").alias("text_values"),
        name("widest").alias("table_type"),
    )


_JSON_SCHEMA = StructType([*SALE_LINE_SCHEMA.fields, StructField("_corrupt_record", StringType(), True)])


def _one_object(line: Column) -> Column:
    """Whether a line holds one JSON object and nothing else."""
    # Put into an array, a line that holds more than its one object is malformed or has two elements.
    alone = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<struct<transaction_id:string>>", {"allowNonNumericNumbers": "true"})
    return (F.size(alone) == 1) & line.rlike(_OBJECT)


def _quotes_a_number(line: Column) -> Column:
    """Whether an amount or discount is a string such as "NaN", which typed parsing takes for a number.

    Read as text, a bare NaN keeps quotes that a string loses. Keys of nested objects don't count.
    """
    text = F.from_json(line, "sale_amount string, discount string", {"allowNonNumericNumbers": "true"})
    words = [F.coalesce(text[c].rlike("^[+-]?[A-Za-z]"), F.lit(False)) for c in ("sale_amount", "discount")]
    return line.rlike(_QUOTED_WORD) & (words[0] | words[1])


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON-lines data into typed sales columns plus a rejection ``reason``.

    A line loads when it is one complete JSON object whose numeric keys hold
    numbers (NaN allowed; quantity a whole number). Missing keys and JSON
    nulls give NULL; unknown keys are ignored. ``reason`` is NULL for a
    loaded line, else 'blank' or 'bad_json'.
    """
    parsed = F.from_json(
        F.col("line"),
        _JSON_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowNonNumericNumbers": "true"},
    )
    staged = lines.select("file_path", F.col("line_no").cast("int").alias("line_no"), "line", parsed.alias("_p"))
    good = (
        F.col("_p").isNotNull()
        & _one_object(F.col("line"))
        & F.col("_p._corrupt_record").isNull()
        & ~_quotes_a_number(F.col("line"))
    )
    reason = (
        F.when(F.col("line").isNull() | F.col("line").rlike(_BLANK), F.lit("blank"))
        .when(~F.coalesce(good, F.lit(False)), F.lit("bad_json"))
    )
    return staged.select(
        "file_path",
        "line_no",
        "line",
        reason.alias("reason"),
        *[F.when(reason.isNull(), F.col(f"_p.{c}")).alias(c) for c in SALES_COLUMNS],
    )


def parse_repaired_lines(lines: DataFrame) -> DataFrame:
    """Parse landed lines once more, reading badly written numbers.

    In sale_amount, quantity and discount one leading '$' is dropped, and a JSON string
    there is read like the text of a CSV field. Everything else keeps the rules of loading.
    """
    csv = lines.where(F.col("file_path").endswith(".csv"))
    fields = F.split("line", ",", -1)
    plain = [F.regexp_replace(fields.getItem(i), r"^\$", "") if c in NUMERIC_COLUMNS else fields.getItem(i) for i, c in enumerate(SALES_COLUMNS)]
    repaired = F.when(F.size(fields) == len(SALES_COLUMNS), F.concat_ws(",", *plain)).otherwise(F.col("line"))
    from_csv = parse_csv_lines(csv.withColumn("line", repaired))

    # Read as text, numbers and quoted numbers look alike; the number rules of CSV fields then decide.
    as_text = StructType([StructField(c, StringType()) for c in [*SALES_COLUMNS, "_corrupt_record"]])
    parsed = F.from_json("line", as_text, {"columnNameOfCorruptRecord": "_corrupt_record", "allowNonNumericNumbers": "true"})
    rows = lines.where(F.col("file_path").endswith(".json")).withColumn("_p", parsed)
    field = {c: F.nullif(F.regexp_replace(f"_p.{c}", r"^\$", ""), F.lit("")) if c in NUMERIC_COLUMNS else F.col(f"_p.{c}") for c in SALES_COLUMNS}
    read = {c: (_long_field if c == "quantity" else _double_field)(field[c]) for c in NUMERIC_COLUMNS}
    good = _one_object(F.col("line")) & F.col("_p._corrupt_record").isNull() & read["sale_amount"][0] & read["quantity"][0] & read["discount"][0]
    reason = F.when(~F.coalesce(good, F.lit(False)), F.lit("bad_json"))
    typed = [F.when(reason.isNull(), read[c][1] if c in read else field[c]).alias(c) for c in SALES_COLUMNS]
    return from_csv.unionByName(rows.select("file_path", F.col("line_no").cast("int").alias("line_no"), "line", reason.alias("reason"), *typed))


def _suffix(c: Column, suffixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | c.endswith(s)
    return cond


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of '.csv' and '.json' files (case-sensitive, gzipped or not); other files are ignored."""
    csv = parse_csv_lines(lines.where(_suffix(F.col("file_path"), [".csv", ".csv.gz"])))
    json = parse_json_lines(lines.where(_suffix(F.col("file_path"), [".json", ".json.gz"])))
    return csv.unionByName(json)


def loaded_rows(parsed: DataFrame, as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """Rows that loaded, in bronze layout, stamped with the load time ``as_of``."""
    if as_of is None:
        stamp = F.current_timestamp()
    elif isinstance(as_of, Column):
        stamp = as_of
    else:
        stamp = F.lit(as_of).cast("timestamp")
    return parsed.where(F.col("reason").isNull()).select(
        "file_path", "line_no", *SALES_COLUMNS, stamp.cast("timestamp").alias("ingestion_timestamp")
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that did not load, with their exact text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def file_manifest(listing: DataFrame, prefix: str = "landing/sales/", suffixes: Sequence[str] | None = None) -> DataFrame:
    """Files under ``prefix`` (a folder, at any depth) with size and modification time.

    Empty files and files whose name starts with '_' or '.' are left out,
    as Spark's own file listing does. ``suffixes`` match case-sensitively.
    """
    folder = prefix if (not prefix or prefix.endswith("/")) else prefix + "/"
    name = F.regexp_extract(F.col("path"), r"[^/]*$", 0)
    cond = (F.col("size_bytes") > 0) & ~name.startswith("_") & ~name.startswith(".")
    if folder:
        cond = cond & F.col("path").startswith(folder)
    if suffixes:
        cond = cond & _suffix(F.col("path"), suffixes)
    return listing.where(cond).select("path", "size_bytes", "modified_at")


def audit_files(listing: DataFrame, lines: DataFrame, loaded: DataFrame, prefix: str = "landing/sales/") -> DataFrame:
    """One row per file that the listing, the landed ``lines`` or the ``loaded`` rows name, with its status.

    The first that holds: 'unlisted'; 'ignored' (not a visible '.csv' or '.json' file under ``prefix``); 'empty';
    'loaded'; 'missing' (listed, but no line arrived); 'damaged' (its lines, with their
    line ends, do not add up to the listed size); 'ready'. Each table is reduced to one row per file before they meet.
    """
    none = F.lit(None).cast("long")
    parts = [
        listing.groupBy("path").agg(F.lit(1).alias("listed"), F.first("size_bytes").alias("size_bytes"), none.alias("lines"), none.alias("bytes"), none.alias("loaded_rows")),
        lines.groupBy(F.col("file_path").alias("path")).agg(
            F.lit(0).alias("listed"), none.alias("size_bytes"), F.count("*").alias("lines"), F.sum(F.coalesce(F.octet_length("line"), F.lit(0)) + 1).alias("bytes"), none.alias("loaded_rows")
        ),
        loaded.groupBy("path").agg(F.lit(0).alias("listed"), none.alias("size_bytes"), none.alias("lines"), none.alias("bytes"), F.count("*").alias("loaded_rows")),
    ]
    files = reduce(DataFrame.unionByName, parts).where("path IS NOT NULL").groupBy("path").agg(*[F.max(c).alias(c) for c in ("listed", "size_bytes", "lines", "bytes", "loaded_rows")])
    name = F.regexp_extract("path", r"[^/]*$", 0)
    ignored = ~F.col("path").startswith(prefix) | name.startswith("_") | name.startswith(".") | ~_suffix(F.col("path"), [".csv", ".json"])
    status = (
        F.when(F.col("listed") == 0, "unlisted")
        .when(ignored, "ignored")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("loaded_rows") > 0, "loaded")
        .when(F.col("lines").isNull(), "missing")
        .when(~F.col("size_bytes").eqNullSafe(F.col("bytes")), "damaged")
        .otherwise("ready")
    )
    return files.select("path", status.alias("status"), "size_bytes", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"))


def files_modified_since(manifest: DataFrame, last_processed: dt.datetime | str) -> DataFrame:
    """Files modified strictly after ``last_processed``."""
    return manifest.where(F.col("modified_at") > F.lit(last_processed).cast("timestamp"))


def files_modified_between(manifest: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Files modified within [start, end], both ends included."""
    return manifest.where(F.col("modified_at").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the selected files (a semi join on the path)."""
    return lines.join(files.select(F.col("path").alias("file_path")), "file_path", "left_semi")


def _relative(path: Column, root: str) -> Column:
    """``path`` with everything up to and including ``root`` and its slash removed."""
    base = root.rstrip("/").split(":", 1)[-1] if root.startswith("file:") else root.rstrip("/")
    start = F.locate(base + "/", path) + F.lit(len(base) + 1)
    return F.when(F.locate(base + "/", path) > 0, path.substr(start, F.lit(1 << 30))).otherwise(path)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing of real files under ``root`` in the landing-listing layout.

    Uses Spark's distributed file listing; file contents are never read.
    Paths are relative to ``root``; ``etag`` is NULL.
    """
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("ignoreMissingFiles", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return found.select(
        _relative(F.col("path"), root).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.lit(None).cast("string").alias("etag"),
    )


CORRUPT = "_corrupt_record"


def _files_reader(spark: SparkSession, schema: StructType):
    return (
        spark.read.schema(StructType([*schema.fields, StructField(CORRUPT, StringType(), True)]))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", "true")
    )


def _split_dead_letters(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    # The parsed frame is staged before it is split: Spark refuses a query
    # that reads only the corrupt-record column of a raw file scan.
    parsed = stage(df.withColumn("source_file", F.col("_metadata.file_path")), "parsed-files")
    good = parsed.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames(), "source_file")
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select("source_file", F.col(CORRUPT).alias("line"))
    return good, bad


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType = SALE_LINE_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Read headered CSV files with an explicit schema: (rows, dead letters).

    For ordinary, quoted CSV exports. Spark's own reader parses in parallel
    across files and splits; malformed records go to the dead-letter frame
    with their source file and text. Missing paths are skipped; a damaged file
    fails the read instead of losing rows. Every row records its ``source_file``.
    """
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        empty = spark.createDataFrame([], StructType([*schema.fields, StructField("source_file", StringType())]))
        return empty, spark.createDataFrame([], "source_file string, line string")
    df = _files_reader(spark, schema).option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(present)
    return _split_dead_letters(df, schema)


def read_json_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType = SALE_LINE_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files with an explicit schema: (rows, dead letters)."""
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        empty = spark.createDataFrame([], StructType([*schema.fields, StructField("source_file", StringType())]))
        return empty, spark.createDataFrame([], "source_file string, line string")
    df = _files_reader(spark, schema).json(present)
    return _split_dead_letters(df, schema)


def read_landed_lines(spark: SparkSession, paths: Sequence[str], root: str | None = None) -> DataFrame:
    """Lines of real text files: file_path, line_no (1-based), line.

    Each file is read whole by one task and split on newlines, which is what
    gives every line its number. Missing paths are skipped; a damaged file fails
    the load instead of losing lines. ``file_path`` is relative to
    ``root`` when given.
    """
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        return spark.createDataFrame([], LINES_SCHEMA)
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .text(present, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))
    )
    parts = F.split(F.col("value"), "\n", -1)
    # A final newline ends the last line rather than starting an empty one.
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    out = text.select("file_path", F.posexplode(trimmed).alias("pos", "line")).select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("line"), "\r$", "").alias("line"),
    )
    if root is not None:
        out = out.withColumn("file_path", _relative(F.col("file_path"), root))
    return out


#: Bytes unpacked at a time.
_CHUNK = 1 << 20
_GZIP = b"\x1f\x8b"


def _unpacked(content: memoryview) -> Iterator[bytes]:
    """The bytes of a file in chunks, unzipped if it is a gzip file; raises if it is damaged."""
    at = 0
    if bytes(content[:2]) != _GZIP:
        while at < len(content):
            yield bytes(content[at : at + _CHUNK])
            at += _CHUNK
        return
    while at < len(content):
        # A gzip file may have several members, each with its own checksum.
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if at >= len(content):
                raise EOFError("the file ends in the middle of its compressed data")
            piece = member.decompress(member.unconsumed_tail or content[at : at + _CHUNK], _CHUNK)
            if not member.unconsumed_tail:
                at += _CHUNK
            yield piece
        at = min(at, len(content)) - len(member.unused_data)
        if not bytes(content[at:]).strip(b"\0"):
            return


def read_contents(spark: SparkSession, paths: Sequence[str], root: str | None = None) -> DataFrame:
    """``file_path`` (relative to ``root`` when given) and ``content`` of real files; missing paths and empty files are skipped."""
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        return spark.createDataFrame([], "file_path string, content binary")
    path = F.col("path") if root is None else _relative(F.col("path"), root)
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(present).select(path.alias("file_path"), "content")


def sound_lines(files: DataFrame) -> DataFrame:
    """Lines of files given as ``file_path`` and ``content``, or the ``damage`` of those that cannot be read.

    A file is unpacked to its end before its first line is passed on, so a damaged one gives no
    line at all, only one row whose ``line`` is NULL and whose ``damage`` says what is wrong. The others are not affected.
    Bytes that are no UTF-8 become replacement characters.
    """

    def problem(content: memoryview) -> str | None:
        try:
            for _ in _unpacked(content):
                pass
        except (EOFError, zlib.error) as error:
            return str(error)
        return None

    def batch(path: str, first: int, lines: list[bytes], damage: str | None = None) -> pa.RecordBatch:
        texts = [x.removesuffix(b"\r").decode("utf-8", "replace") for x in lines] if damage is None else [None]
        numbers = pa.array(range(first, first + len(texts)) if damage is None else [None], pa.int32())
        return pa.record_batch([pa.array([path] * len(texts), pa.string()), numbers, pa.array(texts, pa.string()), pa.array([damage] * len(texts), pa.string())], names=["file_path", "line_no", "line", "damage"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for path, content in zip(rows.column("file_path").to_pylist(), rows.column("content"), strict=True):
                data = memoryview(content.as_buffer()) if content.is_valid else memoryview(b"")
                damage = problem(data)
                if damage is not None:
                    yield batch(path, 0, [], damage)
                    continue
                number, rest = 1, b""
                for chunk in _unpacked(data):
                    *lines, rest = (rest + chunk).split(b"\n")
                    if lines:
                        yield batch(path, number, lines)
                        number += len(lines)
                if rest:
                    yield batch(path, number, [rest])

    return files.select("file_path", "content").mapInArrow(run, f"{LINES_SCHEMA}, damage string")
