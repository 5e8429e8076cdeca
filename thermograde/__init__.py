"""Thermal inspection analytics on Spark.

Grades defects of electrical equipment by load-adjusted overheating and
sticker readings, assembles the inspection protocols, duplicate and service
reports, and totals coverage and daily work, for one plant or a whole fleet
in one job. Every operator is a DataFrame transformation; nothing passes
through the Spark driver.
"""

__version__ = "0.1.0"
