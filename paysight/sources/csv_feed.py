"""Delivered CSV transaction files: split lines into fields, type them, and
quarantine the lines that do not parse.

Input is one row per line, ``(file_name, line_no, line)``: the ``feed_lines``
table, or the lines of files read from a landing folder by
:func:`read_landing_lines`. Line 1 of every file is its header. Every other
line becomes one typed row, or one quarantine row with a reason.

All parsing is done with built-in functions, never by Python, and a large file
is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.functions.columns import MISSING_TOKENS, parse_instant
from paysight.schema import TRANSACTION_FIELDS

INTEGER_FIELDS = ["CountryCode", "FraudResult"]
NUMBER_FIELDS = ["Amount", "Value"]
TIME_FIELD = "TransactionStartTime"

# The typed row produced for an accepted line.
INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    + [
        T.StructField(
            c,
            T.LongType() if c in INTEGER_FIELDS
            else T.DoubleType() if c in NUMBER_FIELDS
            else T.TimestampType() if c == TIME_FIELD
            else T.StringType(),
            True,
        )
        for c in TRANSACTION_FIELDS
    ]
)

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]

# A comma with the field after it. Commas inside a double-quoted piece belong to the field.
_NEXT_FIELD = r',((?:[^",]++|"[^"]*+")*+)'
_INTEGER_TEXT = r"^[+-]?\d+$"
_NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark or trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r+$", "")


def split_fields(line: Column) -> Column:
    """The fields of a line as an array, split on commas outside double quotes. NULL when quotes are unbalanced.

    A field that is quoted as a whole loses its quotes, and a doubled quote inside it is one quote. Other quotes are
    part of the text.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_NEXT_FIELD), 1)
    unquoted = F.transform(found, lambda f: F.when(
        f.rlike('(?s)^".*"$'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"')))
    return F.when(quotes == 0, F.split(line, ",", -1)).when(quotes % 2 == 0, unquoted)


def missing_to_null(text: Column) -> Column:
    """Empty, NA, N/A, null, NaN and None become NULL; other text is kept exactly."""
    return F.when(~text.isin(MISSING_TOKENS), text)


def parse_lines(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Attach the parsed fields and a rejection ``reason`` (NULL when accepted)
    to every data line of ``lines``.

    Returns ``file_name, line_no, line, reason`` and one typed column per
    transaction field.
    """
    data = lines.where(F.col("line_no") > header_line)
    text = clean_line(F.col("line"))
    raw = data.select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "line",
        text.alias("_text"), split_fields(text).alias("_f"),
    )
    values = {c: missing_to_null(F.get("_f", F.lit(i))) for i, c in enumerate(TRANSACTION_FIELDS)}
    typed = {}
    bad = []
    for c in TRANSACTION_FIELDS:
        v = values[c]
        if c in INTEGER_FIELDS:
            ok = v.rlike(_INTEGER_TEXT)
            typed[c] = F.when(ok, v.try_cast("bigint"))
        elif c in NUMBER_FIELDS:
            ok = v.rlike(_NUMBER_TEXT)
            typed[c] = F.when(ok, v.try_cast("double"))
        elif c == TIME_FIELD:
            typed[c] = parse_instant(v)
            ok = typed[c].isNotNull()
        else:
            typed[c] = v
            continue
        bad.append((c, v.isNotNull() & (typed[c].isNull() | ~ok)))
    reason = (
        F.when(F.col("_text") == "", F.lit("blank line"))
        .when(F.col("_f").isNull(), F.lit("unbalanced quotes"))
        .when(F.size("_f") != len(TRANSACTION_FIELDS),
              F.concat(F.lit("expected 16 fields, found "), F.size("_f").cast("string")))
        .when(values["TransactionId"].isNull(), F.lit("empty TransactionId"))
    )
    for c, is_bad in bad:
        reason = reason.when(is_bad, F.lit(f"unparseable {c}"))
    return raw.select(
        "file_name", "line_no", "line", reason.alias("reason"),
        *[typed[c].alias(c) for c in TRANSACTION_FIELDS],
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines, keyed by (file_name, line_no)."""
    return parsed.where(F.col("reason").isNull()).select(*INGESTED_SCHEMA.fieldNames())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: source file, line number, the raw line and why it was rejected."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def file_report(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Per file: data lines after the header, and how many were accepted and rejected."""
    parsed = parse_lines(lines, header_line)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    # Files holding nothing but a header still get a row.
    files = lines.select("file_name").distinct()
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["data_lines", "accepted", "rejected"]],
    )


def read_landing_text(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """Every line of the CSV files under ``root``: ``file_name`` (relative to ``root``), ``split_start`` and ``line``.

    Spark cuts large files into splits, each read by one task; ``split_start`` is the byte at which a line's split
    begins. ``number_lines`` turns that into line numbers. With ``stream=True`` new files are picked up as they land.
    """
    reader = spark.readStream if stream else spark.read
    files = (
        reader.format("text").schema("line string").option("lineSep", "\n")
        .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(root)
    )
    root_path = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    name = F.regexp_extract(F.col("_metadata.file_path"), "^.*?" + _escape_regex(root_path) + "/(.*)$", 1)
    return files.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"), "line")


def number_lines(text: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` of what ``read_landing_text`` returns.

    A task reads the lines of a split one after the other, so their row ids count up from the split's lowest. The lines of a file's
    earlier splits come before that: a running total over one row per split. No file passes through a single task.
    """
    rows = text.select("*", F.monotonically_increasing_id().alias("_row"))
    splits = rows.groupBy("file_name", "split_start").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = F.sum("_lines").over(Window.partitionBy("file_name").orderBy("split_start")) - F.col("_lines")
    splits = splits.select("file_name", "split_start", (earlier - F.col("_first") + 1).alias("_offset"))
    return rows.join(splits, ["file_name", "split_start"]).select(
        "file_name", (F.col("_row") + F.col("_offset")).alias("line_no"), "line")


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the CSV files under ``root``, as ``(file_name, line_no, line)``."""
    return number_lines(read_landing_text(spark, root))


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
