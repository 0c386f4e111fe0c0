"""shelfwatch: retail search-result catalogs on Spark.

Extract listings from stored result pages, type and validate raw listing
records, fold them into a catalog of brands, SKUs, current prices, current
ratings and observation history, and report over it.
"""

__version__ = "0.1.0"
