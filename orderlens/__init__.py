"""orderlens: order-fulfilment analytics on Spark.

From an export of order items (one row per stored version of an item) and a
country-code lookup, the library computes shipping performance by country and
city, demand by place, category, segment, hour and month, price, profit and
discount summaries, and three headline indicators: order cycle time, supplier
response time and the perfect order index.

Every analysis is a function from DataFrames to a lazy DataFrame built only from
built-in Spark expressions, so Catalyst prunes columns, pushes filters into the
scan and plans partial (map-side) aggregation.  Library code never creates or
stops a SparkSession; callers pass their own.
"""

__version__ = "0.1.0"
