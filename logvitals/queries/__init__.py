"""Built-in queries. Each takes ``(spark, source)`` and returns a DataFrame.

The source is either a directory of recorded inputs or a :class:`recording.WarehouseSource`. Given a directory, a query
computes from raw deliveries and writes any tables to a scratch warehouse. Given a warehouse, it reads stored layers.
"""
