"""Spark analytics for reducing surplus food in retail, restaurants and delivery.

Sales, panel, catalogue, delivery, neighbourhood and charity tables go in; demand
forecasts, stock and markdown plans, customer segments and lifetime values,
product similarity, delivery-time models, geographic clusters and donation
priorities come out. Every job is a DataFrame plan that Spark distributes.

Layout:
  sources/    reading and conforming raw tables, writing results
  functions/  column-level helpers (text, calendar, geo, binning, quantiles)
  operators/  DataFrame -> DataFrame building blocks, grouped by domain
  plans/      named jobs that read a folder of tables and return a result
  streaming/  Structured Streaming ingest and incremental demand
"""

__version__ = "0.1.0"
