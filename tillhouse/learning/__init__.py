"""Machine learning forecasts for customers, products and stores.

Forecasts take a ``cutoff`` and train only on rows dated before it: they build training examples from earlier dates
whose outcomes were known by then, fit a model, and predict at the cutoff. Actuals are returned alongside the
predictions, so every run is also a backtest. All inputs hold the latest version of each row.
"""
