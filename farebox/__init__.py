"""Transit ticket analytics on Spark.

Cleans electronic ticket machine exports, computes operating metrics,
builds origin-destination flow tables and forecasts daily passengers per
route. Every step is a DataFrame transformation that stays distributed
from scan to result.
"""

__version__ = "0.1.0"
