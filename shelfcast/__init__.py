"""shelfcast: retail sales analytics and forecasting on Spark.

Daily sales of a supermarket chain are joined with store, transaction, holiday
and oil-price tables; cleaned and encoded; compared store by store with each
state's average; summarised by product family and holiday type; clustered and
classified; and tested and forecast per store and product family, all as Spark
jobs.  Every public function takes and returns DataFrames.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
