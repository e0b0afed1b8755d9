"""Secret scanning: pattern matches, and encoded keys and signed tokens confirmed by their structure.

Passwords in assignments, access keys and long hex strings are found by
pattern. Base64 and hex runs are decoded and reported only if they parse:

- ``key``: a DER value whose nested lengths add up exactly, a length-prefixed
  SSH key, or an armoured key block whose body is one of these;
- ``token``: a signed token whose header is JSON naming an algorithm and whose
  payload is a JSON object.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.storage import read_table

KINDS = ("assign", "access", "hex", "key", "token")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Every hex string, encoded key and token holds a run like this; few texts have one.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=.-]{24}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# Keys kept in JSON or environment strings have line breaks, and at times slashes, written with a backslash.
ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*KEY)-----((?:[A-Za-z0-9+/=\s]++|\\++[rn/])++)-----END \1-----")
ESCAPED = re.compile(r"\\+[rn]?")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
HEX_ENCODED = re.compile(r"[0-9A-Fa-f]+")
CONSTRUCTED = 0x20
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30


def unbase64(text: str) -> bytes | None:
    """Decoded standard or URL-safe base64, with or without padding; None if it isn't any."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _der_end(data: bytes, at: int, end: int, depth: int = 0) -> int | None:
    """End of the DER value at ``at``, if it and all values nested in it fit exactly."""
    if at + 2 > end or depth > 16:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end:
            return None
        size, at = int.from_bytes(data[at : at + width]), at + width
    stop = at + size
    if stop > end:
        return None
    if tag & CONSTRUCTED:
        while at < stop:
            if (at := _der_end(data, at, stop, depth + 1)) is None:
                return None
    return stop


def is_der_key(data: bytes) -> bool:
    """A private key in DER: one sequence that fills ``data``.

    It starts with a version number of one byte, or holds an algorithm and
    encrypted bytes. Public keys and certificates start otherwise.
    """
    if len(data) < 24 or data[0] != SEQUENCE or _der_end(data, 0, len(data)) != len(data):
        return False
    first = 2 + (data[1] & 0x7F if data[1] & 0x80 else 0)
    second = _der_end(data, first, len(data))
    if data[first] == SEQUENCE:
        return second < len(data) and data[second] == OCTETS and _der_end(data, second, len(data)) == len(data)
    return data[first] == INTEGER and data[first + 1] == 1


def is_key(data: bytes | None) -> bool:
    """Whether decoded bytes are a private key, in DER or in the container that SSH keeps them in."""
    return bool(data) and (is_der_key(data) or data.startswith(b"openssh-key-v1\0"))


def is_signed_token(text: str) -> bool:
    """Whether the first two parts of a dotted token are a JSON header with an algorithm and a JSON object."""
    try:
        header, payload = (json.loads(unbase64(part) or b"") for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text in code points, by start, then kind as listed in ``KINDS``."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if LONG_RUN.search(text):
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        spans += [("token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
        spans += _keys(text)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _keys(text: str) -> list[tuple[str, int, int]]:
    blocks = [("key", *m.span()) for m in ARMOUR.finditer(text) if is_key(unbase64(ESCAPED.sub("", m[2])))]
    for m in ENCODED.finditer(text):
        if any(start <= m.start() < end for _, start, end in blocks):
            continue
        is_hex = len(m[0]) % 2 == 0 and HEX_ENCODED.fullmatch(m[0])
        if (is_hex and is_key(bytes.fromhex(m[0]))) or is_key(unbase64(m[0])):
            blocks.append(("key", *m.span()))
    return blocks


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            spans = find_secrets(text or "")
            kinds = [s[0] for s in spans]
            base = _joined([s for s in spans if s[0] in KINDS[:3]])
            rows.append((*map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), _joined(spans)))
        found = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True).astype({"doc_id": "Int64"}), found], axis=1)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: doc_id, a count per kind, base_sha256 and spans.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start,
    joined by commas; base_sha256 is the SHA-256 of that list with the three
    pattern kinds only. Null and empty texts have no spans, repeated rows are
    each scanned, an empty table gives an empty result, and columns other than
    doc_id and text are ignored.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return source.mapInPandas(_scan, f"doc_id long, {counts}, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))
