"""Column expressions shared by the cleansing rules, checks and reports.

Every function takes and returns ``pyspark.sql.Column`` objects built from
Spark's own expressions, so they stay inside whole-stage code generation.
"""
