"""Raw comma-separated rating text: header detection, field splitting, validation and ingestion.

A file's lines arrive as rows (file, line_no, line).  A header is the text
``user_id, business_id, stars`` after removing a leading byte-order mark and
outer white space, wherever it occurs; headers and blank lines are neither
data nor rejects.  Data lines split on commas with no quoting and their
fields are trimmed of spaces, tabs and carriage returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from corate.functions.columns import FIELD_WHITESPACE, ID_WHITESPACE, nonempty, trim_chars, valid_stars

HEADER = "user_id, business_id, stars"
BOM = "\ufeff"
# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

USER, ITEM, STARS = "user_id", "business_id", "stars"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: adds kind (``header``, ``empty`` or ``data``), the trimmed fields and stars.

    Columns: file, line_no, line, kind, n_fields, user_id, business_id, stars_text, stars.
    Each step reads the columns of the step before, so every line is split and
    matched once; the parsed struct is produced by a generator, which keeps
    later filters from re-inlining the parsing expressions.
    """
    step1 = lines.select("file", "line_no", "line", F.regexp_replace(F.col("line"), "^" + BOM, "").alias("_text"))
    step2 = step1.select("file", "line_no", "line", trim_chars("_text", ID_WHITESPACE).alias("_outer"),
                         F.split("_text", ",", -1).alias("_fields"))
    step3 = step2.select(
        "file", "line_no", "line", "_outer", F.size("_fields").alias("n_fields"),
        trim_chars(F.get(F.col("_fields"), 0), FIELD_WHITESPACE).alias(USER),
        trim_chars(F.get(F.col("_fields"), 1), FIELD_WHITESPACE).alias(ITEM),
        trim_chars(F.get(F.col("_fields"), 2), FIELD_WHITESPACE).alias("stars_text"))
    step4 = step3.withColumn("_number", F.when(F.col("stars_text").rlike(DECIMAL_PATTERN),
                                               F.col("stars_text").cast("double")))
    kind = (F.when(F.col("_outer") == F.lit(HEADER), F.lit("header"))
            .when(F.length("_outer") == 0, F.lit("empty")).otherwise(F.lit("data")))
    finite = F.when(~F.isnan("_number") & (F.abs("_number") < F.lit(float("inf"))), F.col("_number"))
    parsed = F.struct(F.col("file"), F.col("line_no"), F.col("line"), kind.alias("kind"), F.col("n_fields"),
                      F.col(USER), F.col(ITEM), F.col("stars_text"), finite.alias(STARS))
    return step4.select(F.inline(F.array(parsed)))


def read_ratings(lines: DataFrame) -> DataFrame:
    """Typed rows of data lines with exactly 3 fields and a finite decimal third field; no range check."""
    p = parse_lines(lines)
    return p.where((F.col("kind") == "data") & (F.col("n_fields") == 3) & F.col(STARS).isNotNull()).select(
        "file", "line_no", USER, ITEM, STARS)


def side_of(file_col: str = "file"):
    f = F.col(file_col)
    return F.when(f.startswith("train/"), F.lit("train")).when(f.startswith("val/"), F.lit("val"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a ``reason`` (null when valid) and their side.

    Valid: exactly 3 fields, non-empty ids and stars a decimal number from 1 to 5.
    """
    p = parse_lines(lines).where(F.col("kind") == "data")
    reason = (F.when(F.col("n_fields") != 3, F.lit("wrong field count"))
              .when(~nonempty(USER) | ~nonempty(ITEM), F.lit("empty id"))
              .when(F.col(STARS).isNull(), F.lit("unreadable stars"))
              .when(~valid_stars(STARS), F.lit("stars out of range")))
    return p.select("file", "line_no", "line", side_of().alias("side"), USER, ITEM, STARS, reason.alias("reason"))


def valid_ratings(lines: DataFrame) -> DataFrame:
    """(file, line_no, side, user_id, business_id, stars) for every valid data line, repeats kept."""
    v = validate_lines(lines)
    return v.where(F.col("reason").isNull()).select("file", "line_no", "side", USER, ITEM, STARS)


def side_ratings(lines: DataFrame, side: str) -> DataFrame:
    """Clean ratings of one side: valid lines merged per (user_id, business_id) to the mean stars."""
    v = valid_ratings(lines).where(F.col("side") == side)
    return v.groupBy(USER, ITEM).agg(F.avg(STARS).alias(STARS))


def _existing_keys(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select("file", "line_no")
    except AnalysisException:
        return None


def ingest(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append valid lines to a ratings table (partitioned by side) and rejects to a quarantine table.

    Lines already present (same file and line number) are skipped, so a rerun
    after a stop or a repeated delivery of a file adds no line twice.  Spark's
    commit protocol makes each append all-or-nothing.
    """
    checked = validate_lines(lines)
    valid = checked.where(F.col("reason").isNull()).select("file", "line_no", "side", USER, ITEM, STARS)
    rejects = checked.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    seen = _existing_keys(spark, table_path)
    if seen is not None:
        valid = valid.join(seen, ["file", "line_no"], "left_anti")
    seen_rejects = _existing_keys(spark, quarantine_path)
    if seen_rejects is not None:
        rejects = rejects.join(seen_rejects, ["file", "line_no"], "left_anti")
    rejects.write.mode("append").parquet(quarantine_path)
    valid.write.mode("append").partitionBy("side").parquet(table_path)
    return spark.read.parquet(table_path).select("file", "line_no", "side", USER, ITEM, STARS)
