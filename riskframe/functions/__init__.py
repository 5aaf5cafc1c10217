"""Row-level expression builders that return Spark SQL strings.

A feature matrix has hundreds of columns. A SQL string needs one JVM call per column, whereas the same
expression built from ``Column`` objects needs dozens. Pass any result to ``selectExpr`` or ``expr``.
"""
