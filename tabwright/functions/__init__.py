"""Scalar functions, written as Spark SQL fragments.

Each function takes SQL expression strings and returns one. A step over hundreds of columns therefore needs one JVM
call per column rather than one per operator, and a fitted step can be saved as plain text.
"""
