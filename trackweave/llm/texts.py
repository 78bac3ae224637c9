"""Reading documents, walking over their texts in tasks, and landing tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackweave.session import new_run_dir
from trackweave.sources.tables import read_table

#: Bytes of text that a task hands to Python code at a time (one longer text goes alone).
SLICE_BYTES = 4 << 20
#: The blank characters between words: space, tab, line feed, \v, \f and carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the session's shared storage and read
    it back: later steps start from files that no lost executor takes along."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece stay within ``SLICE_BYTES``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list], Sequence[pa.Array]]],
              schema: str, *, text_col: str = "text", carry: Sequence[str] = ("doc_id",),
              as_bytes: bool = False) -> DataFrame:
    """One row per document: the ``carry`` columns as they are, then those of ``schema``.

    ``start()`` is called once per task and gives the function that turns a
    list of texts (null: empty) into the new columns, one array each. Only the
    carried columns and the text leave the scan.
    """
    chosen = docs.select(*carry, F.col(text_col).alias("_text"))
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]]

    schema = ", ".join([*types, schema])
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in slices(batch, len(carry)):
                texts = part.column(len(carry))
                if as_bytes:
                    texts = texts.cast(pa.binary())
                empty = b"" if as_bytes else ""
                made = function([t or empty for t in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names)

    return chosen.mapInArrow(run, schema)
