"""ludex: change capture and time-series analytics for a catalog of user-made game maps.

The library turns landed upstream responses (bulk map lookups, creator profiles,
creator map pages, storefront panel lists and ranked pages, link lookups) and the
stored entity tables into current tables, changelogs, ranking events and a CCU
time series.  Every job is a composition of DataFrame operations, so Catalyst
plans the joins, shuffles and scans.

Layout:
    functions   column expressions (time grid, falsy rules, JSON bodies, codes)
    sources     readers for stored tables and landed responses
    operators   DataFrame -> DataFrame transforms, one per job step
    plans       whole jobs over a folder of tables: ``job(spark, folder)``
    streaming   Structured Streaming versions of the whole jobs
"""

__version__ = "0.1.0"
