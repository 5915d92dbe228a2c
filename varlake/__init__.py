"""varlake: snapshot variance reports and a footer-statistics catalog for a Parquet lake, on Spark.

Packages:

- ``sources``: readers for the metrics tree, lake listings, Parquet footers and file lists; CSV sinks.
- ``functions``: column expressions shared by the operators (paths, ratios, flags, bounds).
- ``operators``: DataFrame-to-DataFrame steps (pairing, variance, comparison, catalog, quality).
- ``plans``: end-to-end jobs (variance report, catalog sync, indexed query) and their parameters.
- ``streaming``: Structured Streaming versions of the totals, flags and listing-history jobs.
"""
