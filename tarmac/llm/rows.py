"""Add computed columns to whole rows, a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.words import slices


def column(name: str):
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def is_in_fold(key: str, folds: int, fold: int):
    """Whether a row belongs to one of several folds dealt by the CRC-32 of its key as text."""
    return F.crc32(column(key).cast("string").cast("binary")) % folds == fold


def add_columns(
    docs: DataFrame,
    compute: Callable[[pa.Table], Sequence[pa.Array]],
    added: Mapping[str, T.DataType],
    keep: Sequence[str] | None = None,
    uses: Sequence[str] = (),
) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes from runs of rows with a ``text``.

    ``keep`` names the input columns to return, all by default; ``uses`` names
    those that ``compute`` reads besides the text.  An input column with the
    name of an added one is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(n, t) for n, t in added.items())])

    def run(batches):
        for part in slices(batches):
            new = compute(part)
            yield pa.RecordBatch.from_arrays(
                [*(x.chunk(0) if x.num_chunks else pa.array([], x.type) for x in part.select(kept).columns), *new], names=[*kept, *added]
            )

    return docs.select(*map(column, dict.fromkeys([*kept, "text", *uses]))).mapInArrow(run, schema)
