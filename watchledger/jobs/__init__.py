"""Jobs that write data. Each takes ``(spark, location, settings)`` and returns its results.

``location`` is a folder of tables or a store, and is not modified. A job commits to the store at
``settings.output``, which is seeded with zero-copy references to the input tables.
To update a store in place, pass it as both the location and the output.
"""
