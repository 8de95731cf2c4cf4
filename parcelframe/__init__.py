"""parcelframe: property-sales analytics on Spark.

A library of DataFrame -> DataFrame operators that profile and clean raw
property-sale records, derive sale features, build median-based KPI tables
for dashboards, summarize distributions, run rank and moment based
hypothesis tests, and fit price regressions, monthly forecasts and
neighborhood segments.  Every operator is a lazy Spark plan; jobs in
``parcelframe.plans`` compose them and write their outputs.
"""

__version__ = "0.1.0"
