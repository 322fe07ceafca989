"""Statistical models of spend, revenue and customers.

Spark aggregates rows into sufficient statistics or trains on them with MLlib. NumPy is only used
to solve systems whose size is bounded by the number of dates or channels.
"""
