"""Customer purchase analytics on Spark.

Cleans retail invoice lines, profiles sales, measures recency, frequency and
monetary value per customer, turns them into tie-safe 1-5 scores and named
segments, tests the segments with exact distributed statistics and returns
every finding and chart series as a DataFrame.

Every public function takes and returns ``pyspark.sql.DataFrame`` objects so
it composes with ``df.transform`` and stays a lazy Spark plan until an action.
"""

__version__ = "0.1.0"
