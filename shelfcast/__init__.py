"""shelfcast: weekly demand forecasting for grocery invoice exports on Spark.

The library turns raw invoice export records into cleaned line items, rolls
them up into weekly demand per product, builds lag / rolling-mean / calendar
features with a next-week target, splits each product's history by time, and
scores a naive forecast and a boosted-tree model with a family of error reports.

Every step is a DataFrame -> DataFrame function, so whole jobs stay one lazy
Catalyst plan until a sink writes them.

Layout:
    functions/  column expressions (cleaning, pricing, calendar, errors)
    sources/    export records, stored tables, model datasets, JDBC
    operators/  ingest, weekly roll-up, features, evaluation, ordering, model
    plans/      end-to-end jobs over a folder of tables
    streaming/  Structured Streaming versions of the ingest and roll-up
"""

__version__ = "0.1.0"
