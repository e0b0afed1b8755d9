"""Fields of a JSON object whose keys are not known in advance.

This is the per-row helper behind the event tables; Spark distributes the
payloads and does everything else. A field is the path of keys to a value that
is not an object, joined with '.'. Its value is one letter for the kind
(``KINDS``) followed by the value as text: strings as they are, the rest as JSON.
The letter of a number also tells which column types can hold it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa

from matchlake.functions.sketch import type_text

# Whole numbers that a double holds exactly, longer ones that 64 bits hold, numbers beyond either range, and fractions.
SHORT, LONG, HUGE, FRACTION = "i", "l", "h", "d"
KINDS = {"s": "text", "b": "boolean", "a": "array"} | dict.fromkeys((SHORT, LONG, HUGE, FRACTION), "number")
FIELDS_SCHEMA = "match_id string, seq long, event_type string, fields map<string, string>"


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def _number(text: str) -> float | Decimal:
    value = float(text)
    return value if math.isfinite(value) else Decimal(text)


# The second, slower one keeps the digits of numbers beyond the range of doubles.
_DECODERS = json.JSONDecoder(parse_constant=_not_json), json.JSONDecoder(parse_constant=_not_json, parse_float=_number)
_ARRAYS = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"), default=str, allow_nan=False)


def _storable(text: str) -> str:
    """Text with lone surrogates, which no table can hold, replaced by question marks."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _tagged(value) -> str | None:
    """The value with its letter; an infinite number is an ``OverflowError``."""
    if value is None:
        return None
    kind = type(value)
    if kind is str:
        return "s" + value
    if kind is float:
        if math.isinf(value):
            raise OverflowError
        return FRACTION + repr(value)
    if kind is int:
        letter = SHORT if -(10**15) < value < 10**15 else LONG if -(2**63) <= value < 2**63 else HUGE
        return letter + str(value)
    if kind is bool:
        return "btrue" if value else "bfalse"
    if kind is Decimal:
        return HUGE + str(value)
    try:
        return "a" + _ARRAYS.encode(value)
    except ValueError:
        raise OverflowError from None


def _fields(root: dict) -> dict[str, str | None]:
    out: dict[str, str | None] = {}
    todo = [("", root)]
    while todo:
        prefix, node = todo.pop()
        for key, value in node.items():
            if isinstance(value, dict):
                todo.append((f"{prefix}{key}.", value))
                continue
            path, tagged = prefix + key, _tagged(value)
            if not path.isascii():
                path = _storable(path)
            if tagged is not None and not tagged.isascii():
                tagged = _storable(tagged)
            if out.get(path) is None:
                out[path] = tagged
    return out


def object_fields(text: str | None) -> tuple[str | None, dict[str, str | None]] | None:
    """The type tag (``_T``) and all fields of JSON text; None unless it is one JSON object.

    A JSON null gives a field without a value, an empty object gives none. Of
    two values with the same path (a key may hold a dot), one that isn't null stays.
    """
    for decoder in _DECODERS:
        try:
            root = decoder.decode(text or "")
        except (ValueError, RecursionError):
            return None
        if not isinstance(root, dict):
            return None
        try:
            return type_text(root.get("_T")), _fields(root)
        except OverflowError:
            continue
    return None


def payload_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: the typed events among landed rows, with all their fields."""
    for batch in batches:
        kept, types, ends, paths, values = [], [], [0], [], []
        for at, text in enumerate(batch.column("payload").to_pylist()):
            found = object_fields(text)
            if found and found[0] is not None:
                kept.append(at)
                types.append(_storable(found[0]))
                paths += found[1]
                values += found[1].values()
                ends.append(len(paths))
        keys = [batch.column(name).take(pa.array(kept, pa.int64())) for name in ("match_id", "seq")]
        fields = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(paths, pa.string()), pa.array(values, pa.string()))
        yield pa.RecordBatch.from_arrays([*keys, pa.array(types, pa.string()), fields], ["match_id", "seq", "event_type", "fields"])
