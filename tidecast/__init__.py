"""tidecast: sales analytics and demand forecasting on Apache Spark.

Order lines are cleaned and rolled up into daily series, broken down by
region, category and product, fitted with an additive trend-plus-seasonality
model (many series in parallel), and turned into prediction bands, KPIs,
stock advice and downloadable reports. Every step is a function from
DataFrames to DataFrames, so steps chain with ``DataFrame.transform`` and
Catalyst plans the whole job.
"""

__version__ = "0.1.0"
