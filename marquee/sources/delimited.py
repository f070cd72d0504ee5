"""Unquoted delimited text: tab- or ``\\001``-separated, one record per line, a null token.

Lines are built and split with native string functions instead of the CSV codec, so values are
never quoted or trimmed, and a row read back equals the row written. A value holding the
separator or a line break cannot be represented; writing one fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_TOKEN = "\\N"


def _as_text(c: Column, null: str) -> Column:
    return F.coalesce(c.cast("string"), F.lit(null))


def to_lines(df: DataFrame, cols: list[str], sep: str = "\t", null: str = NULL_TOKEN) -> Column:
    """One text line per row; a value containing ``sep`` or a line break raises an error."""
    checked = []
    for c in cols:
        v = F.col(c).cast("string")
        bad = v.contains(sep) | v.contains("\n") | v.contains("\r")
        checked.append(
            F.when(bad, F.raise_error(F.concat(F.lit(f"value of {c} holds the separator or a line break: "), v)))
            .otherwise(_as_text(F.col(c), null))
        )
    return F.concat_ws(sep, *checked)


def export_delimited(
    df: DataFrame, path: str, sep: str = "\t", null: str = NULL_TOKEN, partition_cols: tuple[str, ...] = ()
) -> None:
    """Write rows as unquoted delimited text in schema order, one folder per partition value."""
    data_cols = [c for c in df.columns if c not in partition_cols]
    out = df.select(to_lines(df, data_cols, sep, null).alias("value"), *partition_cols)
    out.write.mode("overwrite").partitionBy(*partition_cols).text(path)


def parse_delimited(lines: DataFrame, schema: StructType, sep: str = "\t", null: str = NULL_TOKEN) -> DataFrame:
    """Split text lines into typed columns; a missing trailing field is null."""
    parts = F.split(F.col("value"), _regex_quote(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.try_element_at(parts, F.lit(i + 1))
        cols.append(F.when(raw != null, raw).cast(f.dataType).alias(f.name))
    extra = [c for c in lines.columns if c != "value"]
    return lines.select(*cols, *extra)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\t",
                   null: str = NULL_TOKEN) -> DataFrame:
    """Read a headerless delimited table (partition folders become columns)."""
    return parse_delimited(spark.read.text(path), schema, sep, null)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)
