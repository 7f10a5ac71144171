"""Maps a function over the ids and texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text worked on together, unless one text is longer.
SLICE_CHARS = 4_000_000


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``doc_id`` (long) and ``text`` (string, empty for null) of a table."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )


def slices(ids: Sequence, texts: Sequence[str], chars: int = SLICE_CHARS) -> Iterator[tuple[Sequence, Sequence[str]]]:
    """Ids and texts in order, in runs of about ``chars`` characters or one text."""
    start = size = 0
    for end, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield ids[start:end], texts[start:end]
            start, size = end, 0
        size += len(text)
    if start < len(texts):
        yield ids[start:], texts[start:]


def map_texts(docs: DataFrame, function: Callable[[Iterator[tuple[list, list[str]]]], Iterator[dict]], schema: str) -> DataFrame:
    """Runs ``function`` once for each partition of an ``id_and_text`` table. It gets
    slices of ids and texts and yields result columns by name, which are cast to
    ``schema``."""
    to_arrow = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                yield from slices(batch.column(0).to_pylist(), batch.column(1).to_pylist())

        for columns in function(parts()):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[field.name], field.type) for field in to_arrow], schema=to_arrow
            )

    return docs.mapInArrow(run, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
