"""Rows of one key read as a stream, so that a key may have any number of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

_KINDS = {"bigint": pa.int64(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _read(start: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, key = None, None
    for batch in batches:
        out = []
        for name, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if reader is None or name != key:
                if reader:
                    out += [(key, *done) for done in reader.finish()]
                reader, key = start(), name
            out += [(name, *done) for done in reader.add(*row)]
        yield _batch(out, schema)
    if reader:
        yield _batch([(key, *done) for done in reader.finish()], schema)


def read_runs(rows: DataFrame, start: Callable, columns: str) -> DataFrame:
    """The first column of ``rows`` and the ``columns`` that its readers return.

    Rows with the same first value must follow each other in one partition. For each
    such run ``start()`` makes a reader. Its ``add`` gets the other values of each row,
    and ``finish`` is called at the end; both return finished rows.
    """
    key = rows.schema[0]
    ddl = f"{key.name} {key.dataType.simpleString()}, {columns}"
    schema = pa.schema([(name, _KINDS[kind]) for name, kind in (field.split() for field in ddl.split(", "))])
    return rows.mapInArrow(partial(_read, start, schema), ddl)
