"""Forecasts of products too young for a season of their own, from the season of products with similar names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.cleaning import parse_day_first
from tidecast.operators.joins import join_on_keys
from tidecast.operators.rollups import product_daily_sales
from tidecast.sources.tables import read_table, written

SEASON_DATES = 60


def name_words(lines: DataFrame) -> DataFrame:
    """The distinct lower-case words of each product's names on its dated lines: ``product_id, words``."""
    names = lines.where(parse_day_first("order_date").isNotNull()).select("product_id", "product_name").distinct()
    words = F.filter(F.split(F.lower("product_name"), r"\s+"), lambda w: w != "")
    return names.groupBy("product_id").agg(F.array_distinct(F.flatten(F.collect_list(words))).alias("words"))


def similar_by_words(products: DataFrame, k: int = 10, max_words: int = 10) -> DataFrame:
    """The ``k`` seasoned products most similar to each thin one, as rows ``product_id, neighbour, similarity``.

    ``products`` holds ``product_id, words, thin``. Similarity is the number of words two products
    share over the number in either; products that share none are not similar.

    Every product is filed under each subset of its words, and each subset keeps the ``k`` seasoned
    products with the fewest words. A product outside that list has ``k`` others before it that
    share at least as much and add no more, so looking up all subsets of a thin product's words
    finds its best matches exactly, and no frequent word ever brings all its products together.
    Only words found on both sides count for the subsets, and of these the ``max_words`` rarest,
    which bounds the subsets: products with more such words are matched by their rarest ones.
    """
    words = products.select("product_id", "thin", F.size("words").alias("n_words"), F.explode("words").alias("word"))
    use = words.groupBy("word").agg(F.count("*").alias("n"), F.bool_or("thin").alias("some"), F.bool_and("thin").alias("all"))
    common = words.join(use.where("some and not all").select("word", "n"), "word")
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "word"))), 1, max_words)
    # Subsets are texts of words in one fixed order, each behind a blank, which no word holds.
    subsets = F.aggregate("rarest", F.array(F.lit("")), lambda found, w: F.concat(found, F.transform(found, lambda s: F.concat(s, F.lit(" "), w["word"]))))
    filed = common.groupBy("product_id", "thin", "n_words").agg(rarest.alias("rarest")).select("product_id", "thin", "n_words", F.explode(subsets).alias("subset"))
    filed = written(filed.where("subset != ''"), "products_by_words")

    fewest = Window.partitionBy("subset").orderBy("n_words", "product_id")
    best = filed.where("not thin").withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k)
    best = best.select("subset", F.col("product_id").alias("neighbour"), F.col("n_words").alias("neighbour_words"))
    met = filed.where("thin").join(best, "subset").groupBy("product_id", "neighbour").agg(
        F.max(F.size(F.split("subset", " ")) - 1).alias("shared"), F.first(F.col("n_words") + F.col("neighbour_words")).alias("both"),
    )
    similar = met.select("product_id", "neighbour", (F.col("shared") / (F.col("both") - F.col("shared"))).alias("similarity"))
    closest = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "neighbour")
    return similar.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k).drop("place")


def sales_since(days: DataFrame, starts: DataFrame) -> DataFrame:
    """``starts`` (``product_id, ds``) with each product's sales from that day on as ``since``, zero where it sold nothing.

    Days and starts pass in one order per product, so a product's rows are bounded by the calendar.
    """
    marked = days.select("product_id", "ds", "y").unionByName(starts.distinct().withColumn("start", F.lit(True)), allowMissingColumns=True)
    later = Window.partitionBy("product_id").orderBy(F.desc("ds")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("since", F.coalesce(F.sum("y").over(later), F.lit(0.0))).where("start").select("product_id", "ds", "since")


def similar_product_forecast(lines: DataFrame, k: int = 10, season_dates: int = SEASON_DATES) -> DataFrame:
    """Sales in the next 30 days of every product with under ``season_dates`` dates: ``product_id, neighbours, own_sales, projected_sales``.

    ``neighbours`` lists up to ``k`` products with a longer history and similar names, the most
    similar first. Each tells how much it sold in the same 30 days a year ago against its sales since
    the young product began; the mean of these factors scales the young product's own sales.
    Neighbours without sales since then give no factor; without any factor the projection is null.
    """
    days = written(product_daily_sales(lines).select("product_id", "ds", "y"), "product_days")
    last_year = F.col("ds").between(F.date_sub("today", 364), F.date_sub("today", 335))
    spans = join_on_keys(days, days.agg(F.max("ds").alias("today")), ()).groupBy("product_id").agg(
        (F.count("*") < season_dates).alias("thin"), F.min("ds").alias("ds"), F.sum("y").alias("own_sales"),
        F.coalesce(F.sum(F.when(last_year, F.col("y"))), F.lit(0.0)).alias("season_sales"),
    )
    products = written(spans.join(name_words(lines), "product_id"), "named_products")
    thin = products.where("thin").select("product_id", "ds", "own_sales")
    pairs = written(similar_by_words(products, k).join(thin.select("product_id", "ds"), "product_id"), "similar_products")

    since = sales_since(days, pairs.select(F.col("neighbour").alias("product_id"), "ds"))
    since = since.join(products.select("product_id", "season_sales"), "product_id").withColumnRenamed("product_id", "neighbour")
    factor = F.when(F.col("since") > 0, F.col("season_sales") / F.col("since"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("distance"), "neighbour")))
    borrowed = pairs.join(since, ["neighbour", "ds"]).groupBy("product_id").agg(ranked["neighbour"].alias("neighbours"), F.avg(factor).alias("factor"))
    return thin.join(borrowed, "product_id", "left").select(
        "product_id", F.coalesce("neighbours", F.array().cast("array<bigint>")).alias("neighbours"), "own_sales",
        (F.col("own_sales") * F.col("factor")).alias("projected_sales"),
    )


def similar_product_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_product_forecast(read_table(spark, base_dir, "order_lines"))
