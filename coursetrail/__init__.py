"""coursetrail: learning-platform analytics on Spark.

A star schema of students, courses, modules, lessons, learning elements,
topics, enrolments and per-attempt progress facts, with cohort and topic
reports, ad hoc slicing, integrity checks, validated loads, keyed serving
views, and streaming maintenance of those views, all written as DataFrame
plans.
"""

from coursetrail.schema import TABLES, WAREHOUSE_TABLES, spec

__all__ = ["TABLES", "WAREHOUSE_TABLES", "spec"]
