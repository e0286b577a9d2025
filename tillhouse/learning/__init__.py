"""MLlib models trained on the order history.

Forecasts use only orders placed before a cut-off date and are returned alongside the actual
outcomes, so every run is also a backtest. Results are deterministic across reruns.
"""
