"""ovenlytics: order analytics for multi-brand, multi-branch bakeries on Apache Spark.

Raw order-line exports (Arabic and English, messy digits, merged schedule
cells) are cleansed into an ``items`` table, rolled up to ``orders`` and
turned into sales, catalogue, quality, operations, management and lateness
reports.  Every operator is a lazy ``DataFrame -> DataFrame`` function.
"""

__version__ = "0.1.0"
