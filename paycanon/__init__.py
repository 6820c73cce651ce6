"""A canonical store of payment events, built and analysed with Spark.

Product squads export payments with inconsistent schemas. This package normalizes them to one event
model, quarantines invalid rows, keeps the partitioned store up to date, and provides business and
data-quality queries over it.
"""

__version__ = "0.2.0"
