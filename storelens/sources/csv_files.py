"""Loading headered CSV files of the store tables with their fixed schemas.

This is the file-based counterpart of :mod:`storelens.sources.csv_drops`:
a folder (or glob) of CSV files for one table, read by Spark's CSV reader in
parallel, with the declared schema (never inferred).  Rows that do not fit
the schema are kept aside with their raw text instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources import schemas

_CORRUPT = "_corrupt_record"


@dataclass(frozen=True)
class LoadedCsv:
    """Typed rows that fit the schema, and malformed rows with their raw text."""

    rows: DataFrame
    malformed: DataFrame


def read_csv_table(spark: SparkSession, path: str, entity: str) -> LoadedCsv:
    """Read headered CSV files of one store table with its declared schema.

    Line ends may be LF or CRLF, fields may be double-quoted.  A row with the
    wrong number of fields or a value that does not parse as its column type
    goes to ``malformed`` (the fields that did parse plus ``raw``, the line
    text); the others to ``rows``.  The parsed rows are cached: Spark only
    lets queries use the malformed-row column of a parsed (not raw) file
    source, and a lost cached block is parsed again from its file.
    """
    schema = schemas.SCHEMAS[entity]
    with_corrupt = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    df = (
        spark.read.schema(with_corrupt)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .persist()
    )
    rows = df.where(F.col(_CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    malformed = df.where(F.col(_CORRUPT).isNotNull()).select(
        *[f.name for f in schema.fields], F.col(_CORRUPT).alias("raw")
    )
    return LoadedCsv(rows, malformed)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as headered CSV files (the format :func:`read_csv_table` reads).

    Spaces around values are kept (Spark's CSV writer trims them by default),
    so text such as a category with a trailing space survives the trip.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
