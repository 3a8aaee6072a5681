"""Table-specific jobs: silver cleansing, gold star schema, checks, reports,
analytics and the whole warehouse build. Each public job takes
``(spark, root)`` where ``root`` is the folder holding the raw extracts.
"""
