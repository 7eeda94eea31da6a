"""Written outputs: report files, upserts, incremental restatement, the stream and the forecast store."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tidecast.operators.cleaning import clean_order_lines, dated_lines
from tidecast.operators.kpis import forecast_report
from tidecast.plans import incremental
from tidecast.plans.dashboard import dashboard_forecast
from tidecast.plans.store_jobs import forecast_store
from tidecast.sources.export import export_reports, read_reports
from tidecast.sources.tables import read_table
from tidecast.streaming.daily_sales_stream import file_stream, start_region_daily_stream
from tidecast.operators.series import load_series


def test_report_files_round_trip(spark, small_dir, scratch):
    saved = read_table(spark, small_dir, "saved_forecasts")
    report = forecast_report(saved)
    out = os.path.join(scratch, "out")
    export_reports(report, out)
    path = export_reports(report, out)
    files = glob.glob(os.path.join(path, "run_id=*", "*.csv"))
    runs = {r.run_id for r in report.select("run_id").distinct().collect()}
    assert len(files) == len(runs)
    h = {r.run_id: r["count"] for r in report.groupBy("run_id").count().collect()}
    for f in files:
        run = int(os.path.basename(os.path.dirname(f)).split("=")[1])
        with open(f, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "Date,Predicted Sales,Lower Estimate,Upper Estimate"
        assert len(lines) == h[run] + 1
        assert lines[1:] == sorted(lines[1:])
    back = read_reports(spark, out).select(
        F.col("run_id").cast("long"), F.col("Date"), F.col("Predicted Sales"), F.col("Lower Estimate"), F.col("Upper Estimate")
    )
    assert compare(back.columns, back.collect(), back.columns, report.collect(), rel=0, abs_tol=0) is None


def test_upsert_is_idempotent_and_equals_full_clean(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "order_lines")
    store = os.path.join(scratch, "upsert")
    first = incremental.order_lines_upsert(lines, store).collect()
    again = incremental.order_lines_upsert(lines, store).collect()
    full = clean_order_lines(lines).collect()
    cols = list(full[0].asDict())
    assert compare(cols, first, cols, full) is None
    assert compare(cols, again, cols, full) is None


def test_incremental_restates_only_touched_days(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "order_lines")
    store = os.path.join(scratch, "incr")
    out = incremental.incremental_daily_sales(lines, store)
    full = incremental.region_daily(clean_order_lines(lines)).select("region", "ds", "y", "n_lines")
    assert compare(out.columns, out.collect(), full.columns, full.collect()) is None
    again = incremental.incremental_daily_sales(lines, store)
    assert compare(again.columns, again.collect(), full.columns, full.collect()) is None


def test_stream_survives_a_restart(spark, odd_dir, scratch):
    # Split the lines into three arrival files by load time; stop after the first, restart for the rest.
    lines = read_table(spark, odd_dir, "order_lines")
    src = os.path.join(scratch, "incoming")
    ordered = lines.withColumn("__part", F.when(F.col("loaded_at") < "2022-01-01", 0).when(F.col("loaded_at") < "2024-01-01", 1).otherwise(2))
    for part in range(3):
        ordered.where(F.col("__part") == part).drop("__part").coalesce(1).write.parquet(os.path.join(src, f"batch{part}"))
        if part == 0:
            staged = os.path.join(scratch, "arrived")
            os.makedirs(staged)
    table = os.path.join(scratch, "daily")
    ckpt = os.path.join(scratch, "ckpt")
    schema = lines.schema
    files = sorted(glob.glob(os.path.join(src, "batch*", "*.parquet")))
    os.link(files[0], os.path.join(staged, "f0.parquet"))
    start_region_daily_stream(file_stream(spark, staged, schema), table, ckpt).awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        os.link(f, os.path.join(staged, f"f{i}.parquet"))
    start_region_daily_stream(file_stream(spark, staged, schema), table, ckpt).awaitTermination()
    start_region_daily_stream(file_stream(spark, staged, schema), table, ckpt).awaitTermination()
    got = incremental.stored_days(spark, table)
    full = incremental.region_daily(clean_order_lines(lines)).select("region", "ds", "y", "n_lines")
    assert compare(got.columns, got.collect(), full.columns, full.collect()) is None


def test_forecast_store_second_call_is_stored(spark, small_dir, scratch):
    history = load_series(read_table(spark, small_dir, "daily_series"))
    saved = read_table(spark, small_dir, "saved_forecasts")
    store = os.path.join(scratch, "store")
    first = forecast_store(history, saved, store).toPandas()
    files = sorted(glob.glob(os.path.join(store, "*")))
    second = forecast_store(history, saved, store).toPandas()
    assert sorted(glob.glob(os.path.join(store, "*"))) == files, "nothing was missing, so nothing is written"
    assert set(first.source) == {"stored", "computed"}
    assert set(second.source) == {"stored"}
    key = ["series_id", "ds"]
    a = first.drop(columns="source").sort_values(key).reset_index(drop=True)
    b = second.drop(columns="source").sort_values(key).reset_index(drop=True)
    assert a.equals(b)
    refreshed = forecast_store(history, saved, store, refresh=True).toPandas()
    assert set(refreshed.source) == {"computed"}


def test_dashboard_writes_consistent_outputs(spark, small_dir, scratch):
    history = load_series(read_table(spark, small_dir, "daily_series"))
    out = os.path.join(scratch, "dash")
    kpi = dashboard_forecast(history, out, h=14).toPandas().set_index("series_id")
    fc = spark.read.parquet(os.path.join(out, "forecast")).toPandas()
    assert (kpi.h == 14).all()
    short = kpi[kpi.status == "too_short"]
    assert short.projected_total.isna().all() and len(short) >= 1
    for sid, row in kpi[kpi.status == "ok"].iterrows():
        rows = fc[fc.series_id == sid].sort_values("ds")
        assert row.projected_total == pytest.approx(1000 * rows.yhat.iloc[-14:].sum())
    reports = glob.glob(os.path.join(out, "forecast_reports", "series_id=*", "*.csv"))
    assert len(reports) == (kpi.status == "ok").sum()


LINES = "line_id long, order_id string, order_date string, ship_date string, customer_id long, channel string, region string, category string, sub_category string, product_id long, product_name string, quantity int, sales double, source_file string, loaded_at timestamp_ntz"


def _line(line_id, order_date, sales, loaded_at, region="West"):
    """A made-up order line."""
    return (line_id, "o", order_date, None, 1, "online", region, "Toys", "s", 7, "p", 1, sales, "f", loaded_at)


def test_a_line_that_leaves_its_month_leaves_nothing_behind(spark, scratch):
    before, after = dt.datetime(2024, 3, 1), dt.datetime(2024, 8, 1)
    old = spark.createDataFrame([_line(1, "05/01/2024", 10.0, before), _line(2, "06/02/2024", 20.0, before)], LINES)
    moved = spark.createDataFrame([_line(1, "05/03/2024", 11.0, after)], LINES)
    unusable = spark.createDataFrame([_line(3, "n/a", 1.0, after)], LINES)
    store = os.path.join(scratch, "moved")
    incremental.order_lines_upsert(old, store)
    out = incremental.order_lines_upsert(moved.union(unusable), store).collect()
    assert sorted((r.line_id, str(r.order_date)) for r in out) == [(1, "2024-03-05"), (2, "2024-02-06")]
    assert [r.line_id for r in spark.read.parquet(os.path.join(store, "quarantine")).collect()] == [3]
    daily = os.path.join(scratch, "moved_daily")
    incremental.incremental_daily_sales(old, daily)
    days = incremental.incremental_daily_sales(moved, daily).collect()
    assert sorted((str(r.ds), r.y) for r in days) == [("2024-02-06", 20.0), ("2024-03-05", 11.0)]


def test_a_batch_only_adds_to_the_tables(spark, scratch):
    before, after = dt.datetime(2024, 3, 1), dt.datetime(2024, 8, 1)
    old = spark.createDataFrame([_line(1, "05/01/2024", 10.0, before), _line(2, "06/02/2024", 20.0, before)], LINES)
    new = spark.createDataFrame([_line(3, "07/01/2024", 5.0, after)], LINES)
    incremental.incremental_daily_sales(old, scratch)
    files = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(scratch, "*", "batch=0", "**"), recursive=True)}
    incremental.incremental_daily_sales(new, scratch)
    assert files == {f: os.path.getmtime(f) for f in glob.glob(os.path.join(scratch, "*", "batch=0", "**"), recursive=True)}
    written = spark.read.parquet(os.path.join(scratch, "daily")).where("batch > 0").collect()
    assert [(str(r.ds), r.y) for r in written] == [("2024-01-07", 5.0)]


def test_batches_stopped_or_empty_or_undated_lose_nothing(spark, scratch):
    late = dt.datetime(2024, 8, 1)
    lines = lambda rows: spark.createDataFrame(rows, LINES)
    days = lambda: sorted((r.region, str(r.ds), r.y, r.n_lines) for r in incremental.stored_days(spark, scratch).collect())
    incremental.restate_days(lines([_line(9, "n/a", 1.0, late)]), scratch, 0)
    assert days() == []
    incremental.restate_days(lines([_line(1, "05/01/2024", 10.0, late), _line(2, "05/01/2024", 1.0, late)]), scratch, 1)
    moved = lines([_line(1, "06/02/2024", 11.0, late), _line(2, "05/01/2024", 1.0, late, "East")])
    # A run that stops between its two writes, and runs again.
    incremental.upsert_lines(dated_lines(moved, ["region", "sales"]).withColumnRenamed("ds", "order_date"), scratch, 2)
    for _ in range(2):
        incremental.restate_days(moved, scratch, 2)
        assert days() == [("EAST", "2024-01-05", 1.0, 1), ("WEST", "2024-02-06", 11.0, 1)]
    # The day that the first line left is touched again, and the line stays away.
    incremental.restate_days(lines([_line(3, "05/01/2024", 7.0, late)]), scratch, 3)
    assert days() == [("EAST", "2024-01-05", 1.0, 1), ("WEST", "2024-01-05", 7.0, 1), ("WEST", "2024-02-06", 11.0, 1)]


def test_no_line_before_the_cutoff(spark, scratch):
    lines = spark.createDataFrame([_line(1, "05/01/2024", 10.0, dt.datetime(2024, 8, 1))], LINES)
    for _ in range(2):
        assert [r.line_id for r in incremental.order_lines_upsert(lines, os.path.join(scratch, "a")).collect()] == [1]
        assert [r.y for r in incremental.incremental_daily_sales(lines, os.path.join(scratch, "b")).collect()] == [10.0]
    assert incremental.order_lines_upsert(lines.limit(0), os.path.join(scratch, "c")).count() == 0


def test_only_lines_that_can_replace_others_are_compared(spark, scratch, monkeypatch):
    compared, written = [], incremental.written
    monkeypatch.setattr(incremental, "written", lambda df, name: compared.append(name) or written(df, name))
    lines = spark.createDataFrame([(1, dt.date(2024, 1, 5), "a"), (2, dt.date(2024, 2, 5), None)], "line_id long, order_date date, region string")
    stored = lambda: sorted((r.line_id, r.region) for r in incremental.stored_lines(lines, scratch).collect())
    incremental.upsert_lines(lines.limit(0), scratch, 0)
    incremental.upsert_lines(lines, scratch, 1)
    assert compared == [] and stored() == [(1, "a"), (2, None)]
    compared.clear()
    # The first batch with lines runs again after a later one, which still replaces its line.
    incremental.upsert_lines(lines.where("line_id = 2").withColumn("region", F.lit("b")), scratch, 2)
    assert compared == ["replaced_lines", "found_lines"]
    incremental.upsert_lines(lines, scratch, 1)
    assert stored() == [(1, "a"), (2, "b")]


def test_few_replaced_lines_are_found_without_shuffling_all_lines(spark, scratch):
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 60).cast("int"))
    lines = spark.range(20000).select(F.col("id").alias("line_id"), day.alias("order_date"), F.sha2(F.col("id").cast("string"), 256).alias("product_name"))
    incremental.upsert_lines(lines, scratch, 0)
    incremental.upsert_lines(lines.where("line_id = 7").withColumn("product_name", F.lit("new")), scratch, 1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Far less than the stored lines take, and more than one note.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20000)
    try:
        stored = incremental.stored_lines(lines, scratch)
        assert "hashpartitioning" not in stored._jdf.queryExecution().executedPlan().toString()
        assert stored.count() == 20000 and [r.product_name for r in stored.where("line_id = 7").collect()] == ["new"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_many_small_reports_are_written_by_many_tasks(spark, scratch):
    report = spark.range(64).selectExpr("id as run_id", "date'2024-01-01' as date", "1.0D as predicted_sales", "0.0D as lower_estimate", "2.0D as upper_estimate")
    folder = export_reports(report, scratch)
    files = [os.path.basename(f) for f in glob.glob(os.path.join(folder, "run_id=*", "*.csv"))]
    assert len(files) == 64 and len({name.split("-")[1] for name in files}) > 8


def test_exporting_one_run_keeps_the_others(spark, scratch):
    rows = [(1, dt.date(2024, 1, 1), 1.0, 0.0, 2.0), (2, dt.date(2024, 1, 1), 3.0, 2.0, 4.0)]
    report = spark.createDataFrame(rows, "run_id long, date date, predicted_sales double, lower_estimate double, upper_estimate double")
    export_reports(report.where("run_id = 1"), scratch)
    export_reports(report.where("run_id = 2"), scratch)
    assert sorted(r.run_id for r in read_reports(spark, scratch).collect()) == [1, 2]


def test_stream_over_a_folder_of_files_loses_no_line(spark, small_dir, scratch):
    from tidecast.streaming.daily_sales_stream import streaming_daily_sales_job

    lines = read_table(spark, small_dir, "order_lines")
    lines.repartition(5).write.parquet(os.path.join(scratch, "order_lines.parquet"))
    got = streaming_daily_sales_job(spark, scratch)
    full = incremental.region_daily(clean_order_lines(lines)).select("region", "ds", "y", "n_lines")
    assert compare(got.columns, got.collect(), full.columns, full.collect()) is None


def test_a_newer_saved_run_is_served(spark, small_dir, scratch):
    history = load_series(read_table(spark, small_dir, "daily_series"))
    saved = read_table(spark, small_dir, "saved_forecasts")
    lacking = history.join(saved, "series_id", "left_anti")
    number = forecast_store(history, saved, scratch).where("source = 'computed'").first().series_id
    assert not lacking.where(F.col("series_id") == number).isEmpty()
    run = saved.where(F.col("run_id") == saved.first().run_id)
    newer = run.withColumn("series_id", F.lit(number)).withColumn("run_id", F.lit(10**9)).withColumn("created_at", F.lit("2999-01-01").cast("timestamp_ntz"))
    served = forecast_store(history, saved.unionByName(newer.select(*saved.columns)), scratch).where(F.col("series_id") == number)
    assert {r.yhat for r in served.collect()} == {r.yhat for r in run.collect()}
    # An older one is not.
    older = newer.withColumn("created_at", F.lit("2001-01-01").cast("timestamp_ntz"))
    served = forecast_store(history, saved.unionByName(older.select(*saved.columns)), scratch).where(F.col("series_id") == number)
    assert {r.yhat for r in served.collect()}.isdisjoint({r.yhat for r in run.collect()})
