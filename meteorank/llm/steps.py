"""Small helpers the text operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from meteorank.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Later steps then start from files that survive a lost executor, and nothing
    before them runs twice.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def text_groups(texts: pa.Array, chars: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters or one longer text."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


#: Tokenizers join a space to what follows it, not to a visible character before it.
_UNIT_START = re.compile(r"(?<=\S) (?!\Z)")
_LONG_SPACE = re.compile(r" \s")


def split_units(text: str) -> list[str]:
    """Cut a text at spaces into units that byte-level and sentencepiece BPE encode
    independently.  Each unit but the first stands for itself with the space before it.
    """
    units = text.split(" ")
    if units[0] and units[-1] and not _LONG_SPACE.search(text):
        return units
    return _UNIT_START.split(text)


class InUse:
    """Computed values by key.  When ``size`` new ones have come, those not used since the
    last time that happened are dropped."""

    def __init__(self, size: int):
        self.size, self.values, self._older = size, {}, {}

    def missing(self, keys: Iterable[Hashable]) -> list:
        """The keys to compute and put into ``values``, where all others then are."""
        if len(self.values) > self.size:
            self.values, self._older = {}, self.values
        values, older, new = self.values, self._older, []
        for key in keys:
            if key not in values:
                if key in older:
                    values[key] = older[key]
                else:
                    new.append(key)
        return new


def small_batches(batch: pa.RecordBatch, text: int, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in parts whose texts (column ``text``) have at most
    ``size`` bytes, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(ends):
        start = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, start + size, "right")))
        yield batch.slice(low, high - low)
        low = high


def text_results(docs: DataFrame, compute: Callable[[pa.Array], list], schema: str,
                 text: str = "text") -> DataFrame:
    """Add columns computed from whole texts, a few megabytes of them at a time.

    ``compute`` gets the texts (null as empty) and returns one array per field of
    ``schema``.  The result has the fields of ``schema`` and ``row``, a struct of all
    columns of ``docs``, so new names never clash with theirs.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    fields = T._parse_datatype_string(schema).fields
    types = [to_arrow_type(field.dataType) for field in fields]
    names = ["row", *[field.name for field in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(small_batches(batch, 1) for batch in batches):
            found = [pa.array(values, kind) for values, kind in zip(compute(batch.column(1)), types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names)

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *fields]))
