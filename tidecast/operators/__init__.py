"""DataFrame-to-DataFrame operators: cleaning, rollups, series windows, KPIs, advice, comparisons."""
