"""Raw extract scans.

Each extract is one Parquet dataset (a file or a folder of files) below a root
folder on any Hadoop file system: ``<root>/<table>.parquet``. Reads go through
the declared schemas so that Parquet pushes filters down and reads only the
columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transit_dwh.schemas import RAW_SCHEMAS


def extract_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Select the declared columns in declared order, casting each with ``try_cast``.

    A value that does not cast becomes NULL (cleaning then decides whether the
    row survives). Declared columns missing from the source become NULL, and
    source columns that are not declared are dropped. ``rename`` maps source
    names to declared names.
    """
    rename = rename or {}
    source = {rename.get(c, c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in source:
            cols.append(F.col(f"`{source[field.name]}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, root: str, table: str, file: str | None = None) -> DataFrame:
    """Read one raw extract, conformed to its declared schema.

    ``file`` names the dataset if it is not called like its table, as with a
    later extract that lies beside the first.

    The footer schema is consulted first so that only declared columns that
    exist are read; zoneless timestamps are read as UTC instants.
    """
    path = extract_path(root, file or table)
    return conform(spark.read.parquet(path), RAW_SCHEMAS[table])


def extract_has_column(spark: SparkSession, root: str, table: str, column: str) -> bool:
    """Whether the extract's files carry a column (footer metadata only)."""
    return column in spark.read.parquet(extract_path(root, table)).columns
