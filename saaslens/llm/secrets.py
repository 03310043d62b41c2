"""Find passwords, access keys and tokens in texts.

A keyword automaton reads each text once.  Only where a keyword ends is a
pattern tried, anchored at the keyword; kinds that embed a checksum or a
readable header are checked before they count.  Long runs of hex digits have
no keyword: a vector scan over the bytes picks the texts that hold one.

A null text counts as empty.  Documents without a secret are returned with
zero counts and empty spans.  Repeated rows are reported one by one.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saaslens.llm.words import slices, text_bytes

HEX_RUN = 24
#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "jwt", "private_key")
BASE_KINDS = KINDS[:3]
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
    "jwt": ("eyj",),
    "private_key": ("-----begin ",),
}
_WEB = r"[\w-]+"  # characters of web-safe base 64
_WEB_RUN = re.compile(_WEB, re.A)
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{%d,}" % HEX_RUN),
    "github": re.compile(r"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
    "npm": re.compile(r"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
    "jwt": re.compile(rf"eyJ{_WEB}\.eyJ{_WEB}\.{_WEB}", re.A),
    "private_key": re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """The six base-62 digits of the CRC-32 that close a token of the ghp_ and npm_ families."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def _is_jwt(found: re.Match) -> bool:
    head = found[0].split(".")[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, binascii.Error, TypeError, RecursionError):  # the last for deeply nested junk
        return False


def _has_checksum(found: re.Match) -> bool:
    return token_checksum(found[0][4:-6]) == found[0][-6:]


VALID = {
    "assign": lambda found: len(found[2]) >= 6,
    "access": lambda found: len(found[0]) >= 20,
    "github": _has_checksum,
    "npm": _has_checksum,
    "jwt": _is_jwt,
    "private_key": lambda found: True,
}


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for keyword in keywords:
            automaton.add_word(keyword, (kind, len(keyword) - 1))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, has_hex_run: bool = True) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in order; ends are exclusive."""
    found, free = [], dict.fromkeys(KEYWORDS, 0)
    # U+0130 alone turns into two characters when lower-cased, which would shift positions.
    for last, (kind, back) in _automaton().iter(text.replace("İ", "_").lower()):
        start = last - back
        if start < free[kind]:
            continue
        if match := PATTERNS[kind].match(text, start):
            free[kind] = match.end()
            if VALID[kind](match):
                found.append((start, KINDS.index(kind), match.end()))
        elif kind == "jwt":  # what must follow the first part is missing, so later starts in it fail too
            free[kind] = _WEB_RUN.match(text, start).end()
    if has_hex_run:
        found += [(m.start(), KINDS.index("hex"), m.end()) for m in PATTERNS["hex"].finditer(text)]
    return sorted(found)


def _with_hex_run(texts: pa.Array) -> np.ndarray:
    """The texts that hold a run of at least HEX_RUN lower-case hex digits."""
    data, offsets = text_bytes(texts)
    other = np.ones(256, dtype=bool)
    other[list(b"0123456789abcdef")] = False
    edges = np.concatenate([[-1], np.flatnonzero(other[data]), [len(data)]])
    long = np.flatnonzero(np.diff(edges) > HEX_RUN)
    out = np.zeros(len(texts), dtype=bool)
    for a, b in zip(edges[long] + 1, edges[long + 1], strict=True):  # a run may cross from text to text
        out[np.searchsorted(offsets, a, side="right") - 1 : np.searchsorted(offsets, b - 1, side="right")] = True
    return out


def _listed(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            texts, out = rows.column("text"), []
            for text, hex_run in zip(texts.to_pylist(), _with_hex_run(texts).tolist(), strict=True):
                spans = find_spans(text or "", hex_run)
                base = [s for s in spans if s[1] < len(BASE_KINDS)]
                counts = [sum(kind == k for _, kind, _ in base) for k in range(len(BASE_KINDS))]
                out.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts, a digest of the assign, access and hex spans, and all spans.

    Spans read kind:start:end in code points, by start and then kind, joined by commas.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
