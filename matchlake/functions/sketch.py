"""Type sketch of a JSON document: every leaf path with the name of its type.

Objects recurse into every key (paths join keys with '.'); a non-empty array
adds '[]' to the path and recurses into its first element, or into every
element when ``all_elements`` is set. Leaves are named ``str``, ``int``
(a number without fraction or exponent), ``float``, ``bool``, ``NoneType``,
``empty_list`` and ``empty_dict``.

This is the per-row helper behind the profiling jobs; Spark distributes the
documents and does all counting.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_TYPE = T.ArrayType(T.ArrayType(T.StringType()))


def leaf_type(value) -> str:
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, int):
        return "int"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "str"
    if value is None:
        return "NoneType"
    if isinstance(value, list):
        return "empty_list"
    return "empty_dict"


def sketch(value, all_elements: bool = False) -> set[tuple[str, str]]:
    """Distinct (path, type name) pairs of one parsed JSON value."""
    out: set[tuple[str, str]] = set()
    stack = [("", value)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, dict) and node:
            for key, child in node.items():
                stack.append((f"{path}.{key}" if path else key, child))
        elif isinstance(node, list) and node:
            children = node if all_elements else node[:1]
            for child in children:
                stack.append((f"{path}[]", child))
        else:
            out.add((path, leaf_type(node)))
    return out


def sketch_text(text: str | None, all_elements: bool = False, objects_only: bool = False):
    """Sketch of JSON text as [[path, type], ...]; None when the text is not (object) JSON."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if objects_only and not isinstance(value, dict):
        return None
    return [[p, t] for p, t in sorted(sketch(value, all_elements))]


def sketch_column(text: Column, all_elements: bool = False, objects_only: bool = False) -> Column:
    """Sketch of a column of JSON text.

    Documents can be large, and an Arrow batch would hold thousands of them at
    once. A plain function gets them a hundred at a time.
    """
    return F.udf(lambda t: sketch_text(t, all_elements, objects_only), SKETCH_TYPE, useArrow=False)(text)


SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("is_event", T.BooleanType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("shape", T.LongType()),
        T.StructField("leaves", SKETCH_TYPE),
    ]
)


def type_text(value) -> str | None:
    """``_T`` as text the way a string-typed JSON field reads it: strings as is, others as JSON."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def shape_id(leaves: list[list[str]]) -> int:
    """Stable signed 64-bit id of a sorted leaf list."""
    digest = hashlib.blake2b("\n".join(f"{p}\t{t}" for p, t in leaves).encode("utf-8"), digest_size=8)
    return int.from_bytes(digest.digest(), "big", signed=True)


def payload_shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: per landed row its event type and shape id.

    The leaf list of a shape is emitted only the first time a batch meets
    that shape, so what crosses back into the JVM per row is a few small
    columns, not the whole sketch.
    """
    for batch in batches:
        seen: set[int] = set()
        rows = []
        for match_id, seq, text in zip(batch["match_id"], batch["seq"], batch["payload"]):
            try:
                value = json.loads(text) if text is not None else None
            except ValueError:
                value = None
            if not isinstance(value, dict):
                rows.append((match_id, seq, False, None, None, None))
                continue
            leaves = [[p, t] for p, t in sorted(sketch(value, all_elements=True))]
            sid = shape_id(leaves)
            first = sid not in seen
            seen.add(sid)
            rows.append((match_id, seq, True, type_text(value.get("_T")), sid, leaves if first else None))
        yield pd.DataFrame(rows, columns=SHAPES_SCHEMA.fieldNames())
