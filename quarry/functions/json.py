"""JSON expressions: scalar by path, object to columns, array to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_value(col, path: str, type_: str = "string") -> Column:
    """A scalar at a JSON path (``$.a[0].b``), cast with NULL on failure; an object or array gives NULL."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_c(col)), path, "variant"))
    return F.when(~kind.rlike("^(OBJECT|ARRAY)"), F.get_json_object(_c(col), path).try_cast(type_))


def json_to_columns(df: DataFrame, col: str, schema: str, rename: dict[str, str] | None = None) -> DataFrame:
    """A JSON object column to typed (optionally renamed) columns."""
    out = df.withColumn("__j", F.from_json(F.col(col), schema)).select("*", "__j.*").drop("__j", col)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def json_explode(df: DataFrame, col: str, element_schema: str, outer: bool = False) -> DataFrame:
    """One row per element of a JSON array of objects (``CROSS APPLY OPENJSON``);
    ``element_schema`` is DDL of the object's fields (``"a int, b string"``).

    An empty or unparseable array drops the parent row unless ``outer``.
    """
    from pyspark.sql.types import ArrayType, StructType
    arr = F.from_json(F.col(col), ArrayType(StructType.fromDDL(element_schema)))
    gen = F.inline_outer(arr) if outer else F.inline(arr)
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, gen)
