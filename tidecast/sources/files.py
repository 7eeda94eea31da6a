"""Reading sales exports and prepared series straight from files or catalog tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.cleaning import plain_decimal
from tidecast.operators.series import load_series
from tidecast.sources.tables import written

# Python-style encoding names mapped to the names Spark's CSV reader accepts.
ENCODINGS = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1", "utf8": "UTF-8", "utf-8": "UTF-8"}

SALES_HEADER = ["Order Date", "Region", "Category", "Sales"]
# A number as programs write it, exponents included.
NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def _export_rows(spark: SparkSession, path: str, encoding: str, max_columns: int, multi_line: bool) -> tuple[DataFrame, Callable[[str], Column]]:
    """The records of all files under ``path`` (with ``file``, its address), and how to get a record's field by header name.

    A file's header is its record that names all of ``SALES_HEADER``. Every field is text;
    an empty one is null, and so is one that the file's header lacks.

    The headers are looked for and written first: while they are few, the records are then not
    shuffled to find theirs. Of the records, only as many fields are read as the widest header
    has, because the CSV reader is slow with fields that a record lacks.
    """
    names = [f"field{i}" for i in range(max_columns)]
    reader = spark.read.option("encoding", ENCODINGS.get(encoding.lower(), encoding)).option("quote", '"').option("escape", '"').option("multiLine", multi_line)
    raw = reader.schema(", ".join(f"{n} string" for n in names)).csv(path)
    with_fields = lambda width: raw.select(F.col("_metadata.file_path").alias("file"), F.array(*names[:width]).alias("fields"))
    is_header = F.forall(F.array(*map(F.lit, SALES_HEADER)), lambda name: F.coalesce(F.array_contains("fields", name), F.lit(False)))
    last_named = F.array_max(F.transform("fields", lambda name, i: F.when(name.isNotNull(), i + 1)))
    headers = with_fields(max_columns).where(is_header).groupBy("file").agg(F.min("fields").alias("header"), F.max(last_named).alias("width"))
    headers = written(headers, "export_headers")
    width = headers.agg(F.max("width")).first()[0] or 1
    rows = with_fields(width).where(~is_header).join(headers.select("file", "header"), "file", "left")
    header = F.coalesce("header", F.raise_error(F.concat(F.lit("missing columns in "), F.col("file"))).cast("array<string>"))

    def value(name: str) -> Column:
        place = F.array_position(header, name).cast("int")
        return F.when(place > 0, F.nullif(F.get("fields", place - 1), F.lit("")))

    return rows, value


def read_sales_csv(spark: SparkSession, path: str, encoding: str = "latin1", max_columns: int = 40, multi_line: bool = True) -> DataFrame:
    """Read a CSV export, or a folder of them, into ``order_date_text, region, category, sales``.

    Columns are found by each file's own header, so their order may differ between files. Every
    column is read as text (no inference pass over the data); fields use double quotes with
    inner quotes doubled and may hold line breaks; ``sales`` keeps plain decimal numbers and
    turns ``NA``, ``N/A``, ``12,50`` and the like into null, while ``NA`` stays a label in text
    columns. Other columns are ignored. Reading a file fails if none of its lines names all
    four columns within its first ``max_columns`` fields. Without ``multi_line``, a large file
    is split between tasks, and a line break always ends a record.
    """
    rows, value = _export_rows(spark, path, encoding, max_columns, multi_line)
    return rows.select(
        value("Order Date").alias("order_date_text"), value("Region").alias("region"), value("Category").alias("category"),
        plain_decimal(F.trim(value("Sales"))).alias("sales"),
    )


def export_name(file: Column) -> Column:
    """The name of an export from its address: the file's own, or the value of its ``key=value`` folder if it lies in one."""
    decoded = lambda text: F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    folder = F.regexp_extract(file, r"/[^/=]+=([^/]*)/[^/]*$", 1)
    return F.when(folder != "", decoded(decoded(folder))).otherwise(decoded(F.substring_index(file, "/", -1)))


def import_sales_folder(spark: SparkSession, path: str, encoding: str = "latin1", max_columns: int = 40) -> DataFrame:
    """Import a folder of sales exports as one table, each file by its own header.

    Returns ``file_name, row_id, order_date_text, region, category, product_name, sales``, one row
    per record. Text comes back as it was written, line breaks, quotes and edge spaces
    included (inside a field, the line ends of a Windows file become line feeds); empty text is null, as are ``sales`` and row numbers that are no numbers, and the
    columns ``Row ID`` and ``Product Name`` where a file lacks them. Files that Spark wrote under
    a ``key=value`` folder are named by that value. See :func:`read_sales_csv` for failures.
    """
    rows, value = _export_rows(spark, path, encoding, max_columns, multi_line=True)
    sales = F.trim(value("Sales"))
    return rows.select(
        export_name(F.col("file")).alias("file_name"), value("Row ID").try_cast("bigint").alias("row_id"), value("Order Date").alias("order_date_text"),
        value("Region").alias("region"), value("Category").alias("category"), value("Product Name").alias("product_name"),
        F.when(sales.rlike(NUMBER), sales.try_cast("double")).alias("sales"),
    )


def load_series_from(spark: SparkSession, source: str, fmt: str = "parquet", keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Load a prepared ``(keys..., ds, y)`` series from files of format ``fmt`` or, with ``fmt="table"``, a catalog table."""
    df = spark.table(source) if fmt == "table" else spark.read.format(fmt).load(source)
    return load_series(df, keys)
