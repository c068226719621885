"""The schema of JSON documents, from the types that occur at each path."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from pageflow.operators.landing import parse_documents

SPARK_TYPES = {"STRING": T.StringType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType()}


def _leaves(document) -> Iterator[tuple[tuple, str]]:
    """Path and type of each value; a path holds keys, and None for an array's elements."""
    todo = [((), document)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            todo.extend(((*path, key), v) for key, v in value.items())
        elif isinstance(value, list):
            todo.extend(((*path, None), v) for v in value)
        elif value is not None:
            # bool before int, which it is a kind of
            names = {str: "STRING", bool: "BOOLEAN", int: "BIGINT", float: "DOUBLE"}
            yield path, names[type(value)]


def discovered_fields(files: DataFrame, body: str = "body") -> DataFrame:
    """``field``, ``type`` and ``path`` of each leaf of the valid documents.

    A field that was seen with several types is STRING. Values that are always null or empty give no field. Keys
    are told apart by case. ``path`` holds the keys, with NULL for the elements of an array.
    """
    def types_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {leaf for text in batch.column(0) for leaf in _leaves(json.loads(text.as_py(), strict=False))}
            names = ["".join("[]" if key is None else f".{key}" for key in path).removeprefix(".") for path, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([t for _, t in found], pa.string()),
                 pa.array([list(path) for path, _ in found], pa.list_(pa.string()))], names=["field", "type", "path"])

    valid = parse_documents(files.select(F.col(body).alias("text"), F.col(body).alias("copy")), "copy").where("valid")
    return (valid.select("text").mapInArrow(types_of, "field string, type string, path array<string>")
            .groupBy("field").agg(F.when(F.count_distinct("type") > 1, "STRING").otherwise(F.min("type")).alias("type"),
                                  F.min("path").alias("path")))


def schema_of(fields: list[tuple[tuple, str]]) -> T.DataType:
    """The nested type that holds the given paths and types.

    Where a place holds values of different shapes, it is text. Of keys that differ only in case, which a table
    cannot hold side by side, the first one counts.
    """
    heads = {path[0] for path, _ in fields if path}
    if not heads:
        return SPARK_TYPES[fields[0][1]]
    if any(not path for path, _ in fields) or None in heads and len(heads) > 1:
        return T.StringType()

    def below(head) -> T.DataType:
        return schema_of([(path[1:], kind) for path, kind in fields if path[0] == head])

    if None in heads:
        return T.ArrayType(below(None))
    first = {key.lower(): key for key in sorted(heads, reverse=True)}
    return T.StructType([T.StructField(key, below(key)) for key in sorted(first.values())])
