"""tablewise: profiling, cleaning, feature engineering, text, models and scoring on Spark.

Stateless operators are functions from DataFrame to DataFrame (or Column to
Column); anything fitted to data is a ``pyspark.ml`` Estimator/Model so that one
saved pipeline serves training, batch scoring and streams.
"""

__version__ = "0.1.0"
