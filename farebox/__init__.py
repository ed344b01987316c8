"""farebox: cleaning and summarizing hourly transit ridership exports on Spark.

Raw export lines are validated against ordered rules, floored to the hour,
de-duplicated and totalled per hour, station and payment method, with a data
quality report of why lines were rejected.  Everything runs as DataFrame
plans built from Spark's own functions.
"""

__version__ = "0.1.0"
