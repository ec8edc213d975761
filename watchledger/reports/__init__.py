"""Read-only reports. Each takes ``(spark, location, settings)`` and returns a DataFrame.

``location`` is a directory of tables or a store.
"""
