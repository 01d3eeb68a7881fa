"""Supervised learning on large tables with PySpark.

``functions`` builds expressions, ``operators`` provides DataFrame transformations, ``models``
fits and tunes estimators, and ``sources`` reads and writes tables. ``plans`` and ``streaming`` compose
them into ready-made jobs. The caller owns the Spark session.
"""

__version__ = "0.2.0"
