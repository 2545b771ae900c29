"""Column expressions that use only Spark's built-in functions.

Arguments typed ``str`` are column names or SQL expressions; every function returns a ``Column``.
"""
