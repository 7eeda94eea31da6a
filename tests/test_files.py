"""Reading CSV exports and prepared series from files."""

import datetime as dt
import os

import pytest


from tidecast.operators.kpis import forecast_report, report_for_display
from tidecast.operators.rollups import daily_sales
from tidecast.sources.files import import_sales_folder, load_series_from, read_sales_csv
from tidecast.sources.tables import read_table

# A made-up export in Latin-1 with quoting, a non-ASCII label, NA values and an empty date.
SAMPLE = (
    "Row ID,Order Date,Region,Category,Sales,Product Name\n"
    '1,01/02/2017,West,Desks,100.00,"Desk, oak ""XL"""\n'
    "2,1/2/2017,East,Phones,51.00,Phone\n"
    "3,04/02/2017,Québec,Desks,49.00,Chair\n"
    "4,05/02/2017,NA,Desks,NA,Lamp\n"
    "5,,West,Paper,500.00,Ream\n"
)


def test_read_sales_csv_latin1(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "wb") as fh:
        fh.write(SAMPLE.encode("latin-1"))
    rows = read_sales_csv(spark, path, "latin1").collect()
    assert [r.region for r in rows] == ["West", "East", "Québec", "NA", "West"]
    assert [r.sales for r in rows] == [100.0, 51.0, 49.0, None, 500.0]
    assert rows[4].order_date_text is None
    daily = {r.ds: r.y for r in daily_sales(read_sales_csv(spark, path).withColumnRenamed("order_date_text", "order_date")).collect()}
    assert daily == {dt.date(2017, 2, 1): 151.0, dt.date(2017, 2, 4): 49.0, dt.date(2017, 2, 5): 0.0}


def test_load_series_from_files(spark, small_dir):
    df = load_series_from(spark, os.path.join(small_dir, "daily_series.parquet"))
    assert df.columns == ["series_id", "ds", "y"]
    assert df.count() == read_table(spark, small_dir, "daily_series").count()


def test_report_for_display(spark, small_dir):
    shown = report_for_display(forecast_report(read_table(spark, small_dir, "saved_forecasts"))).first()
    assert len(shown["Date"]) == 10 and shown["Predicted Sales"].count(".") == 1
    assert len(shown["Predicted Sales"].split(".")[1]) == 2


def test_folder_of_exports_is_read_by_each_files_header(spark, scratch):
    # Made-up exports with different column orders.
    with open(os.path.join(scratch, "a.csv"), "w", encoding="latin-1") as file:
        file.write("Order Date,Region,Category,Sales\n01/02/2023,Süd,Toys,10.5\n")
    with open(os.path.join(scratch, "b.csv"), "w", encoding="latin-1") as file:
        file.write('Row ID,Category,Sales,Order Date,Region\n7,"Toys, ""big""",NA,02/02/2023,NA\n')
    rows = {tuple(r) for r in read_sales_csv(spark, scratch).collect()}
    assert rows == {("01/02/2023", "Süd", "Toys", 10.5), ("02/02/2023", "NA", 'Toys, "big"', None)}


def test_a_file_without_the_needed_columns_fails(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write("Order Date,Region,Sales\n01/02/2023,West,10.5\n")
    with pytest.raises(Exception, match="missing columns"):
        read_sales_csv(spark, scratch).collect()


def test_records_with_line_breaks_come_back_whole(spark, scratch):
    # Made-up exports: line breaks, quotes and edge spaces inside fields, Windows line ends, a column that one file lacks.
    with open(os.path.join(scratch, "a b+c%.csv"), "w", encoding="latin-1", newline="") as file:
        file.write('Product Name,Order Date,Region,Category,Sales,Row ID\n"Desk,\n ""oak"" ",01/02/2023, Süd ,Toys,1.5E7,1\nLamp,,NA,"",NaN,x\n')
    with open(os.path.join(scratch, "b.csv"), "w", encoding="latin-1", newline="") as file:
        file.write('Sales,Order Date,Region,Category\r\n-3,02/02/2023,"two\r\nlines",C\r\n')
    rows = {tuple(r) for r in import_sales_folder(spark, scratch).collect()}
    assert rows == {
        ("a b+c%.csv", 1, "01/02/2023", " Süd ", "Toys", 'Desk,\n "oak" ', 1.5e7), ("a b+c%.csv", None, None, "NA", None, "Lamp", None),
        ("b.csv", None, "02/02/2023", "two\nlines", "C", None, -3.0),
    }
    assert read_sales_csv(spark, scratch).count() == 3


def test_records_are_neither_shuffled_nor_cut_to_find_their_headers(spark, scratch):
    # Made-up exports: headers of different widths, an empty column name, short and long records, and a file with a second header.
    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write("Order Date,Region,Category,Sales\n01/02/2023,West\n\n02/02/2023,East,Toys,2,x,y,z\n")
    with open(os.path.join(scratch, "b.csv"), "w") as file:
        file.write("a,,c,d,Sales,Category,Region,Order Date,Row ID\n1,2,3,4,5,Desks,North,03/02/2023,9\n")
    with open(os.path.join(scratch, "c.csv"), "w") as file:
        file.write("Region,Sales,Category,Order Date\nSouth,7,Lamps,04/02/2023\nSales,Region,Category,Order Date,a,b,c,d,e,f,Row ID\n")
    rows = import_sales_folder(spark, scratch)
    assert {tuple(r) for r in rows.collect()} == {
        ("a.csv", None, "01/02/2023", "West", None, None, None), ("a.csv", None, "02/02/2023", "East", "Toys", None, 2.0),
        ("b.csv", 9, "03/02/2023", "North", "Desks", None, 5.0), ("c.csv", None, "04/02/2023", "South", "Lamps", None, 7.0),
    }
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert "field10#" in plan and "field11#" not in plan


def test_a_folder_of_exports_without_records_is_empty(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w"):
        pass
    assert import_sales_folder(spark, scratch).count() == 0
