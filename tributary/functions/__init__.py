"""Column expressions: casts, calendar parts, text, HTML and measure parsing.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation (no Python UDF).
"""
