"""General reshaping: flatten nested structs, strip name prefixes, select what exists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.sources.telemetry import events


def _leaves(dtype: T.StructType, prefix: Sequence[str]) -> list[list[str]]:
    out: list[list[str]] = []
    for field in dtype.fields:
        path = [*prefix, field.name]
        if isinstance(field.dataType, T.StructType) and field.dataType.fields:
            out.extend(_leaves(field.dataType, path))
        else:
            out.append(path)
    return out


def flatten_structs(df: DataFrame) -> DataFrame:
    """Expand nested structs into dotted column names in one projection; arrays stay whole."""
    cols = []
    for path in _leaves(df.schema, []):
        ref = F.col(f"`{path[0]}`")
        for part in path[1:]:
            ref = ref[part]
        cols.append(ref.alias(".".join(path)))
    return df.select(*cols)


def strip_prefixes(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Remove the first matching prefix from each column name.

    When the stripped name would clash with an existing or earlier name, the
    column keeps its full name.
    """
    prefixes = list(prefixes)
    taken: set[str] = set()
    names = []
    for name in df.columns:
        new = name
        for prefix in prefixes:
            if name.startswith(prefix):
                new = name[len(prefix):]
                break
        if new != name and (new in taken or new in df.columns):
            new = name
        taken.add(new)
        names.append(new)
    return df.toDF(*names)


def select_present(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Project the requested columns that exist, in the requested order."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in wanted if c in present])


def flatten_telemetry(raw_telemetry: DataFrame) -> DataFrame:
    """All events (one per match_id and seq) as one wide table of dotted leaf columns."""
    ev = events(raw_telemetry)
    return flatten_structs(ev)
