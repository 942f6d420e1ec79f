"""Column expressions: repairs, checks, parsers and small numeric helpers.

All expressions use Spark built-in functions, so they run in generated JVM code. Their results
do not depend on the session time zone or ANSI mode.
"""
