"""salescast: monthly sales analytics and forecasting across many series, on Spark.

Invoice lines are rolled up into local-calendar (Bikram Sambat style) monthly
series, cleaned, diagnosed, turned into feature tables, modelled with MLlib and
NumPy-in-Spark jobs, forecast recursively and queried through tables of
free-text questions.  Every operator takes and returns DataFrames keyed by
series, so one job handles any number of series.
"""

__version__ = "0.1.0"
