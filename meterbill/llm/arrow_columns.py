"""Add columns computed from a text column in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.llm.word_hashes import blocks


def text_blocks(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    return blocks(column, most_bytes)


def list_blocks(column: pa.Array, most_rows: int) -> Iterator[tuple[int, pa.Array]]:
    for at in range(0, len(column), most_rows):
        yield at, column.slice(at, most_rows)


def with_columns(frame: DataFrame, source: str, kinds: dict[str, str], compute: Callable[[pa.Array], tuple[pa.Array, ...]],
                 cut=text_blocks, most: int = 1 << 19) -> DataFrame:
    """``frame`` with the columns ``kinds`` (name: type) computed from ``source`` in one step; older ones of those names go."""
    kept = frame.drop(*kinds)
    schema = kept.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in kinds.items())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, texts = batch.columns[:-1], batch.column(batch.num_columns - 1)
            for row, block in cut(texts, most):
                yield pa.RecordBatch.from_arrays(
                    [c.slice(row, len(block)) for c in rest] + list(compute(block)), names=schema.names)

    return kept.select(*(F.col(f"`{c}`") for c in kept.columns), frame[source].alias("__source")).mapInArrow(run, schema)


def with_column(frame: DataFrame, source: str, name: str, kind: str, compute: Callable[[pa.Array], pa.Array],
                cut=text_blocks, most: int = 1 << 19) -> DataFrame:
    """``frame`` with column ``name`` of type ``kind`` computed from ``source``; an older column of that name goes."""
    return with_columns(frame, source, {name: kind}, lambda block: (compute(block),), cut, most)
