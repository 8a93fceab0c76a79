"""Read and write tab-delimited gzip files in the bulk-load text format of SQL warehouses.

Null is written as ``\\N``, and backslash, tab, LF and CR are backslash-escaped. Every row is
therefore one line, and null stays distinct from every string, which quoted CSV cannot guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.functions.expressions import column

_NULL = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of scalar columns to ``folder``, which must not already exist."""
    cells = [_escape(column(name).cast("string")) for name in df.columns]
    df.select(F.concat_ws("\t", *cells)).write.text(
        folder, compression="gzip", lineSep="\n"
    )


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_delimited``, restoring the original values."""
    df = spark.read.text(folder, lineSep="\n").select(
        F.split("value", "\t").alias("cells")
    )
    typed_columns = [
        _unescape(F.col("cells")[position]).cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    return df.select(typed_columns)


def _escape(text: Column) -> Column:
    for char, escaped in {"\\": r"\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.coalesce(text, F.lit(_NULL))


def _unescape(cell: Column) -> Column:
    # Cells never contain raw tabs, so "\t" + "b" is a safe placeholder for an escaped backslash.
    text = F.replace(cell, F.lit(r"\\"), F.lit("\tb"))
    for char, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(escaped), F.lit("\tt" if char == "\t" else char))
    text = F.replace(
        F.replace(text, F.lit("\tb"), F.lit("\\")), F.lit("\tt"), F.lit("\t")
    )
    return F.when(~cell.contains("\\"), cell).when(cell != _NULL, text)
