"""Cleaning raw order lines: day-first dates, label normalisation, copies of a line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.cleaning import is_blank, nan_to_null, normalize_label, parse_day_first

CLEAN_COLUMNS = [
    "line_id", "order_id", "order_date", "ship_date", "customer_id", "channel", "region",
    "category", "sub_category", "product_id", "product_name", "quantity", "sales", "loaded_at",
]


def parse_order_dates(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line's order-date text and flag the texts that could not be read.

    ``parse_ok`` is true for a parsed date, false for non-blank unreadable text
    and null for null or blank text. In strict mode the job fails on the first
    unreadable text instead.
    """
    text = F.col("order_date")
    parsed = parse_day_first(text)
    ok = F.when(~is_blank(text), parsed.isNotNull())
    if strict:
        parsed = F.when(ok == F.lit(False), F.raise_error(F.concat(F.lit("unreadable order date: "), text))).otherwise(parsed).cast("date")
    return lines.select(
        F.col("line_id").cast("bigint").alias("line_id"),
        text.alias("order_date_text"),
        parsed.alias("order_date"),
        ok.alias("parse_ok"),
    )


def to_series(lines: DataFrame) -> DataFrame:
    """Name and type order lines as a line-grain ``(ds, y)`` history, one row per stored line."""
    return lines.select(
        F.col("line_id").cast("bigint").alias("line_id"),
        parse_day_first("order_date").alias("ds"),
        nan_to_null("sales").alias("y"),
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """All order-line columns with dates parsed, labels normalised and NaN sales made null."""
    return lines.select(
        F.col("line_id").cast("bigint").alias("line_id"),
        "order_id",
        parse_day_first("order_date").alias("order_date"),
        parse_day_first("ship_date").alias("ship_date"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "channel",
        normalize_label("region").alias("region"),
        normalize_label("category").alias("category"),
        "sub_category",
        F.col("product_id").cast("bigint").alias("product_id"),
        "product_name",
        F.col("quantity").cast("int").alias("quantity"),
        nan_to_null("sales").alias("sales"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        F.col("order_date").alias("order_date_text"),
    )


def one_row_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``; rows sharing a line id are copies of each other.

    Copies are equal in every column, so comparing whole rows finds them by hashing,
    where keeping the first row per id would sort all lines. Local copies are dropped
    map-side before the shuffle.
    """
    return df.distinct()


def with_outcome(lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` with every cleaned column, ``outcome`` (``clean`` or ``quarantine``) and ``reason``.

    Writing this once, partitioned by ``outcome``, produces the clean table and
    the quarantine in a single pass over the lines.
    """
    typed = one_row_per_line(typed_lines(lines))
    dated = F.col("order_date").isNotNull()
    reason = F.when(dated, F.lit(None).cast("string")).when(is_blank("order_date_text"), F.lit("missing_date")).otherwise(F.lit("bad_date"))
    return typed.withColumn("reason", reason).withColumn("outcome", F.when(dated, F.lit("clean")).otherwise(F.lit("quarantine")))


def clean_and_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order lines into the clean table and the quarantine of undated lines.

    Clean rows: one per ``line_id``, dated, columns as ``CLEAN_COLUMNS``.
    Quarantine rows: one per ``line_id`` whose order date is missing or
    unreadable, with the raw date text and the reason.
    """
    typed = one_row_per_line(typed_lines(lines))
    clean = typed.where(F.col("order_date").isNotNull()).select(*CLEAN_COLUMNS)
    quarantine = typed.where(F.col("order_date").isNull()).select(
        "line_id",
        "order_date_text",
        F.when(is_blank("order_date_text"), F.lit("missing_date")).otherwise(F.lit("bad_date")).alias("reason"),
        "loaded_at",
    )
    return clean, quarantine


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """The clean order-line table: one row per line, dated, labels normalised."""
    return clean_and_quarantine(lines)[0]


def dated_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``line_id`` with a usable order date, projected early to ``columns``.

    Only the needed columns are parsed and shuffled for the copy removal.
    """
    needed = {"line_id", "order_date", *columns}
    projected = lines.select(*[c for c in lines.columns if c in needed])
    typed = projected.select(
        F.col("line_id").cast("bigint").alias("line_id"),
        parse_day_first("order_date").alias("ds"),
        *[_clean_column(c) for c in columns if c not in ("line_id", "order_date")],
    )
    return one_row_per_line(typed.where(F.col("ds").isNotNull()))


def _clean_column(name: str):
    if name in ("region", "category"):
        return normalize_label(name).alias(name)
    if name == "sales":
        return nan_to_null(name).alias(name)
    return F.col(name)
