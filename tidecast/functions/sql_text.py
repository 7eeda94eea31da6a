"""SQL text fragments (DuckDB dialect) used by the SQL statements that state what some jobs return.

They mirror the column expressions in :mod:`tidecast.functions.cleaning` so a
job can be checked against an independent SQL statement of its rules.
"""

from __future__ import annotations


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _ymd_sql(text: str, pattern: str, y: int, m: int, d: int) -> str:
    return (
        f"try_cast(concat_ws('-', regexp_extract({text}, '{pattern}', {y}), "
        f"lpad(regexp_extract({text}, '{pattern}', {m}), 2, '0'), "
        f"lpad(regexp_extract({text}, '{pattern}', {d}), 2, '0')) AS DATE)"
    )


def day_first_sql(x: str, with_time: bool = True, with_dash: bool = True) -> str:
    """Day-first date parsing of text column ``x``: d/M/yyyy [time], d-M-yyyy, yyyy-MM-dd."""
    text = trim_sql(x)
    slash = "^(\\d{1,2})/(\\d{1,2})/(\\d{4})( \\d{1,2}:\\d{2}(:\\d{2})?)?$" if with_time else "^(\\d{1,2})/(\\d{1,2})/(\\d{4})$"
    parts = [_ymd_sql(text, slash, 3, 2, 1)]
    if with_dash:
        parts.append(_ymd_sql(text, "^(\\d{1,2})-(\\d{1,2})-(\\d{4})$", 3, 2, 1))
    parts.append(_ymd_sql(text, "^(\\d{4})-(\\d{2})-(\\d{2})$", 1, 2, 3))
    return "coalesce(" + ", ".join(parts) + ")"


def label_sql(x: str) -> str:
    """Trimmed, upper-cased label; empty becomes null."""
    return f"nullif(upper({trim_sql(x)}), '')"


def nan_null_sql(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def epoch_days_sql(x: str) -> str:
    return f"CAST(date_diff('day', DATE '1970-01-01', {x}) AS DOUBLE)"


CLEAN_LINES_SQL = f"""
SELECT line_id, order_id, {day_first_sql('order_date')} AS order_date, {day_first_sql('ship_date')} AS ship_date,
       customer_id, channel, {label_sql('region')} AS region, {label_sql('category')} AS category, sub_category,
       product_id, product_name, quantity, {nan_null_sql('sales')} AS sales, loaded_at
FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
WHERE {day_first_sql('order_date')} IS NOT NULL
"""
