"""Builders for scalar Spark SQL expression strings.

SQL strings work in ``selectExpr``, ``F.expr`` and catalog views, so each rule is defined once.
Arguments are column names or other SQL expressions.
"""
