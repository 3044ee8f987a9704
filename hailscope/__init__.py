"""Ride-hailing demand analytics on Apache Spark.

``functions`` provides column expressions, while ``operators`` and ``models`` provide DataFrame
transformations. ``sources`` reads and writes tables, ``jobs`` and ``streaming`` keep them up to
date, and ``plans`` composes all of these into named queries over a directory of input tables.
"""

__version__ = "0.1.0"
