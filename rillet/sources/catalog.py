"""Session tables declared by schema, format and options, and positional inserts.

A declared table is a named, typed source or sink: reading it gives a batch
or streaming DataFrame registered as a temporary view under its name, and
inserting into it matches columns by position, the way a SQL ``INSERT``
without a column list does.  Column names of the query do not matter; arity
and types do, and a mismatch fails before anything runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


# Sources that bring their own columns; the declaration is compared with them.
FIXED_SCHEMA = ("kafka", "rate", "rate-micro-batch", "socket", "binaryFile")


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None

    @property
    def struct(self) -> StructType:
        parsed = _parse_datatype_string(self.schema)
        if not isinstance(parsed, StructType):
            raise ValueError(f"schema of {self.name} is not a list of columns")
        return parsed


def declare(spark: SparkSession, spec: TableSpec, streaming: bool = False) -> DataFrame:
    """Read the declared table (as a stream when asked) and register it as a temporary view."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(spec.format).options(**spec.options)
    if spec.format not in FIXED_SCHEMA:
        reader = reader.schema(spec.struct)
    df = reader.load(spec.path) if spec.path else reader.load()
    given = [(f.name, f.dataType) for f in df.schema.fields]
    if given != [(f.name, f.dataType) for f in spec.struct.fields]:
        raise ValueError(f"{spec.name} is declared as {spec.schema}, its source gives {df.schema.simpleString()}")
    df.createOrReplaceTempView(spec.name)
    return df


def insert_by_position(df: DataFrame, target: TableSpec) -> DataFrame:
    """Rename and cast ``df``'s columns to the target's, by position; fail on arity or type mismatch."""
    cols = target.struct.fields
    if len(df.columns) != len(cols):
        raise ValueError(f"{target.name} has {len(cols)} columns, the query gives {len(df.columns)}")
    for got, want in zip(df.schema.fields, cols):
        if got.dataType != want.dataType and not (got.dataType.typeName() == "string" and want.dataType.typeName() == "binary"):
            raise TypeError(f"column {want.name} of {target.name} is {want.dataType.simpleString()}, "
                            f"the query gives {got.dataType.simpleString()}")
    return df.select(*[F.col(f"`{c}`").cast(w.dataType).alias(w.name) for c, w in zip(df.columns, cols)])
