"""Column expressions that use only Spark's built-in functions.

String arguments are interpreted as column names or Spark SQL expressions.
"""
