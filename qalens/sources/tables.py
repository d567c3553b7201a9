"""Reading the delivered tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy:
Catalyst prunes the columns a report does not use and pushes its filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qalens.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """A delivered table by name: from ``root`` when given, else the catalog."""
    if root is None:
        return spark.table(name)
    return spark.read.parquet(table_path(root, name))


def _convert(c: Column, source_type, target_type) -> Column:
    if source_type == target_type:
        return c
    return c.try_cast(target_type)


def apply_contract(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Give ``df`` exactly the declared columns, order and types.

    Values that do not convert become null instead of failing the job, and a
    declared column missing from the input is added as null. Extra columns are
    dropped. No row is added, removed or changed otherwise.
    """
    if isinstance(schema, str):
        schema = schemas.DELIVERED[schema]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = _convert(F.col(field.name), present[field.name], field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
