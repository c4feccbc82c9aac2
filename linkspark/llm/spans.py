"""Typed character spans found in texts, and digests of them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

#: ``start`` and ``end`` count code points, ``end`` exclusive; ``basic`` marks plain-format matches.
SPANS = StructField("spans", ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("basic", BooleanType())])))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("basic", pa.bool_())]))


def span_array(found: list[list[tuple[str, int, int, bool]]]) -> pa.Array:
    """The Arrow column of one span list per text."""
    return pa.array(found, type=_ARROW)


def render(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def count_kind(spans: Column, kind: str) -> Column:
    """How many plain-format spans of one kind there are."""
    return F.size(F.filter(spans, lambda s: s.basic & (s.kind == kind))).cast("long")


def basic_digest(spans: Column) -> Column:
    """SHA-256 of the rendered plain-format spans, in hex."""
    return F.sha2(render(F.filter(spans, lambda s: s.basic)), 256)
