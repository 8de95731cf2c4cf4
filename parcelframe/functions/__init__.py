"""Column-level building blocks: text, number, date, label and statistics expressions.

All are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""
