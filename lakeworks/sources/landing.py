"""Strict parsing of raw JSON lines into typed records, with a reason for each line that is refused.

Spark's own JSON reader converts values freely (a number becomes text, ``1.0``
becomes a whole number) and accepts text after the object.  A landing feed has
to tell these apart, so the lines are parsed in Arrow batches instead.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lakeworks.functions.text import strip_ws

_WHOLE_BITS = {"int": 31, "bigint": 63}


def _refuse(token: str):
    raise ValueError(f"{token} is not JSON")


def _whole(digits: str) -> int | float:
    # more digits than any BIGINT has: only good for a column of floating numbers
    return int(digits) if len(digits) <= 20 else float(digits)


_DECODER = json.JSONDecoder(parse_int=_whole, parse_constant=_refuse)


def _fits(value, kind: str) -> bool:
    """Whether a JSON value may stand in a column of SQL type ``kind`` (null always may)."""
    if value is None:
        return True
    if kind == "string":
        return isinstance(value, str)
    if isinstance(value, bool):
        return False
    if kind in _WHOLE_BITS:
        limit = 1 << _WHOLE_BITS[kind]
        return isinstance(value, int) and -limit <= value < limit
    return isinstance(value, (int, float))


def _convert(value, kind: str):
    if value is None or kind in _WHOLE_BITS:
        return value
    # half of a surrogate pair is legal in JSON but cannot be stored as UTF-8
    return value.encode("utf-8", "replace").decode() if kind == "string" else float(value)


def parse_line(line: str, kinds: dict[str, str], needed: list[str]) -> tuple[str | None, list]:
    """``(reason, values)`` of one line: reason is null for a good record, else values are all null."""
    nothing = [None] * len(kinds)
    try:
        record = _DECODER.decode(line)
    except (ValueError, RecursionError):
        return "not_json", nothing
    if not isinstance(record, dict):
        return "not_json", nothing
    if not all(_fits(record.get(name), kind) for name, kind in kinds.items()):
        return "wrong_type", nothing
    if any(record.get(name) is None for name in needed):
        return "missing_value", nothing
    return None, [_convert(record.get(name), kind) for name, kind in kinds.items()]


def parse_records(lines: DataFrame, schema: T.StructType, needed: list[str]) -> DataFrame:
    """Parse ``lines`` (``file_name``, ``line``) into ``(file_name, line, reason, *schema)``.

    ``reason`` is null for a record that fits the schema, else the first of
    ``not_json`` (not exactly one JSON object), ``wrong_type`` and
    ``missing_value`` (a needed field is absent or null) that applies.  Blank and
    null lines are no records and are left out.  A field given twice counts with
    its last value.  Works on streams as well.
    """
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    out = T.StructType([T.StructField(c, T.StringType()) for c in ("file_name", "line", "reason")] + list(schema.fields))
    arrow = to_arrow_schema(out)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, texts = batch.column("file_name"), batch.column("line")
            parsed = [parse_line(text, kinds, needed) for text in texts.to_pylist()]
            columns = [[reason for reason, _ in parsed], *([values[i] for _, values in parsed] for i in range(len(kinds)))]
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, list(arrow)[2:])]
            yield pa.RecordBatch.from_arrays([files.cast(arrow.field(0).type), texts.cast(arrow.field(1).type), *arrays], schema=arrow)

    records = lines.select("file_name", "line").where(strip_ws(F.col("line")) != "")
    return records.mapInArrow(parse, out)
