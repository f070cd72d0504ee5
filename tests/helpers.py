"""Small helpers shared by the tests."""

from __future__ import annotations


def column_values(spark, fn, values, schema="v string"):
    """Apply a Column function to one-column rows and return the results in input order."""
    from pyspark.sql import functions as F

    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"i int, {schema}")
    return [r[0] for r in df.select(fn(F.col(schema.split()[0])).alias("out"), "i").orderBy("i").collect()]
