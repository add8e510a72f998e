"""End-to-end jobs: each reads the landed tables below a root folder and returns a DataFrame.

Every job takes ``(spark, root)`` plus optional parameters, so a scheduler,
a notebook or a test can run it the same way.
"""
