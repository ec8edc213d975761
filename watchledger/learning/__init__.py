"""Models trained on the logs. Each entry point takes ``(spark, location, settings)``."""
