"""pitwall: race-timing analytics on Spark.

Loads lap and result files landed by a timing download into year-partitioned
raw tables, stages and models them as driver, lap and result tables, checks
their keys, and reports on tyre degradation, pit-stop time and how both relate
to race results. Every step is a DataFrame transformation that Spark plans and
distributes; nothing collects data to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
