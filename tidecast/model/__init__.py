"""The additive forecasting model: features, per-series fit, Spark-side scoring and bands.

yhat = y_scale · (trend(t) + weekly(d) + yearly(d)), where t maps a series'
history onto [0, 1], d counts days since 1970-01-01, the trend is piecewise
linear with bends at changepoints, and the seasonal terms are Fourier series
of period 7 and 365.25 days.
"""
