"""voltwell: Spark jobs for running an electric-vehicle charging network.

The package turns the operator's tables (users, stations, piles, tariffs,
top-ups, raw order exports, the request log) and a public charging-session
dataset into cleaned detail tables, dashboard marts, bills, audits, load
series, forecasts, geographic answers and live streams.  Every operator is a
DataFrame -> DataFrame function; the modules under ``plans`` bind them to
table folders.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
