"""Column expressions shared by the operators: dates, labels, numbers, seasonality."""
