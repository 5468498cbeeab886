"""Places where a user's own code plugs into a job.

Built-in jobs use native column expressions; these hooks run user functions
where no expression fits.  Python user code runs in Arrow-batched pandas
functions (``mapInPandas``), never one Spark row at a time through pickling,
and works on batch and streaming inputs alike.  Where the user logic can be
written as column expressions (key selectors, folds, per-pair or per-window
results), the hooks take Column callbacks and stay inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from rillet.session import ship_by_value

ship_by_value(__name__)


def _schema(schema: StructType | str) -> StructType:
    from pyspark.sql.types import _parse_datatype_string

    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def map_records(df: DataFrame, fn: Callable[[dict], tuple], schema: StructType | str) -> DataFrame:
    """One record in, one record out: ``fn`` maps a row (as a dict) to a tuple of ``schema``."""
    out = _schema(schema)
    names = out.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [fn(r) for r in pdf.to_dict("records")]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out)


def flat_map(
    df: DataFrame,
    fn: Callable[[dict], Iterable[tuple]],
    schema: StructType | str,
    setup: Callable[[], Any] | None = None,
) -> DataFrame:
    """One record in, any number out.

    With ``setup``, a resource (a lookup table, a model) is built once per
    task before the first record and passed to ``fn`` as a second argument.
    """
    out = _schema(schema)
    names = out.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup is not None else None
        for pdf in batches:
            rows: list[tuple] = []
            for r in pdf.to_dict("records"):
                rows.extend(fn(r, resource) if setup is not None else fn(r))
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out)


def flat_map_with_resource(
    df: DataFrame,
    resource: DataFrame,
    key: str,
    fn: Callable[[dict, Any], Iterable[tuple]],
    schema: StructType | str,
    setup: Callable[[list[tuple]], Any] = list,
    copies: int = 4,
) -> DataFrame:
    """One record in, any number out, with a resource of any size.

    Records and resource rows are dealt to tasks by ``key``.  Each task passes
    the resource rows of its own keys to ``setup`` once and then ``fn(record,
    result)`` for every record, which may only ask for the record's key.  Records
    of one key are spread over ``copies`` tasks, each with a copy of its
    resource rows.  Records pass through in batches and are never held together.
    """
    out = _schema(schema)
    salts = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(copies)).cast("int")
    side = lambda t, n, s: t.select(F.col(key).alias("_key"), s.alias("_salt"), F.lit(n).alias("_side"), F.struct(*t.columns).alias(f"_{n}"))
    both = side(resource, 0, salts).unionByName(side(df, 1, salt), allowMissingColumns=True)
    dealt = both.repartition("_key", "_salt").sortWithinPartitions("_side")
    target = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        ready, made = False, None
        for batch in batches:
            records = batch.column("_side").to_numpy() == 1
            split = len(records) - int(records.sum())
            held += [tuple(r.values()) for r in batch.column("_0").slice(0, split).to_pylist()]
            if split == len(records):
                continue
            if not ready:
                ready, made, held = True, setup(held), []
            rows = [row for r in batch.column("_1").slice(split).to_pylist() for row in fn(r, made)]
            columns = list(zip(*rows)) or [[] for _ in target]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return dealt.select("_side", "_0", "_1").mapInArrow(run, out)


def fold(
    df: DataFrame,
    group: list[str],
    value: Column,
    zero: Column,
    add: Callable[[Column, Column], Column],
    merge: Callable[[Column, Column], Column],
    finish: Callable[[Column], Column] = lambda acc: acc,
    out: str = "result",
    block_rows: int = 65_536,
) -> DataFrame:
    """A user aggregate with mergeable partial results, written as column lambdas.

    Each group is first folded with ``add`` within blocks of ``block_rows``
    input rows, so no list is longer than that however large a group is; then
    the partials of a group are combined with ``merge``.  ``zero`` must have
    the accumulator type.
    """
    block = F.floor(F.monotonically_increasing_id() / F.lit(block_rows))
    sliced = df.withColumn("_v", value).withColumn("_slice", block)
    partial = sliced.groupBy(*group, "_slice").agg(F.aggregate(F.collect_list("_v"), zero, add).alias("_acc"))
    return partial.groupBy(*group).agg(
        F.aggregate(F.collect_list("_acc"), zero, merge, finish).alias(out)
    )


def per_row(df: DataFrame, fn: Callable[[DataFrame], dict[str, Column]], keep: list[str]) -> DataFrame:
    """A Column callback over each row (a window result, a joined pair): adds the returned columns."""
    return df.select(*keep, *[c.alias(name) for name, c in fn(df).items()])


def connect_with_state(
    control: DataFrame,
    data: DataFrame,
    key: str,
    order: str,
    on_control: Callable[[tuple | None, dict], tuple | None],
    on_data: Callable[[tuple | None, dict], tuple | None],
    output_schema: StructType | str,
    state_schema: StructType | str,
) -> DataFrame:
    """Two streams, one keyed handler pair: control rows write the key's state, data rows read it.

    Both inputs must be streams sharing ``key`` and an ``order`` column; within
    a micro-batch a key's rows are handled in ``order``.  ``on_control`` returns
    the new state (a tuple of ``state_schema``), ``on_data`` an output tuple or
    None.  State is kept per key in Spark's state store and survives restarts;
    a key's rows of one micro-batch are handled together, so a hot key is
    bounded by the batch size.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    out = _schema(output_schema)
    names = out.fieldNames()
    tagged = control.withColumn("_side", F.lit("control")).unionByName(
        data.withColumn("_side", F.lit("data")), allowMissingColumns=True
    )
    # pandas holds integers with gaps as floats, so they travel as text.
    whole = [f.name for f in tagged.schema.fields if isinstance(f.dataType, IntegralType) and f.name not in (key, order)]
    tagged = tagged.withColumns({c: F.col(c).cast("string") for c in whole})

    def run(_key, chunks, state):
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        current = tuple(state.get) if state.exists else None
        rows = []
        for row in pdf.to_dict("records"):
            row |= {c: int(row[c]) if isinstance(row[c], str) else None for c in whole}
            if row["_side"] == "control":
                current = on_control(current, row)
            else:
                result = on_data(current, row)
                if result is not None:
                    rows.append(result)
        if current is not None:
            state.update(current)
        yield pd.DataFrame(rows, columns=names)

    return tagged.groupBy(key).applyInPandasWithState(
        run, out, _schema(state_schema), "append", GroupStateTimeout.NoTimeout
    )
