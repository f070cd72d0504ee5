"""Column expressions that clean crawled fields.

Every function here takes and returns a ``Column`` built only from Spark's native functions, so
whole-stage code generation keeps the cleaning inside the scan's pipeline.
"""
