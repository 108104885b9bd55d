"""Risk scores and a volume forecast.

Each model is trained only on data available before a cutoff and returns the actual outcome alongside
the prediction, so every run is also a backtest.
"""
