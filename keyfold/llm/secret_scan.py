"""Secrets in texts, also those hidden in encoded parts.

Every text is searched as it stands. Parts that look URL-encoded, escaped (as in
JSON, HTML or source code) or base64-encoded (compressed or not) are decoded and put on a worklist; each
decoded layer is searched and unwrapped in turn, until nothing new appears.
Layers seen before are skipped, so encodings that lead back to themselves end.
Finds are reported at the place in the original text that they were decoded from.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keyfold.session import ship_package

#: In the order in which finds at one place are listed.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_ESCAPE = re.compile(
    r"(?P<url>(?:%[0-9A-Fa-f]{2})+)|\\u\{(?P<braces>[0-9A-Fa-f]{1,6})\}|\\u(?P<u>[0-9A-Fa-f]{4})|\\x(?P<x>[0-9A-Fa-f]{2})"
    r"|&#[xX](?P<hex>[0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});|(?P<named>&(?:quot|apos|amp|lt|gt);|\\[nrt\"'/\\])")
_NAMED = {"&quot;": '"', "&apos;": "'", "&amp;": "&", "&lt;": "<", "&gt;": ">", "\\n": "\n", "\\r": "\r", "\\t": "\t"}
_BASE64 = re.compile(r"[A-Za-z0-9+/]{16,}={0,2}")
_BASE64_URL = re.compile(r"[A-Za-z0-9_-]{16,}={0,2}")
_ALPHABET = string.ascii_letters + string.digits + "+/"
_ALPHABET_URL = string.ascii_letters + string.digits + "-_"
# Fewer characters hold no secret that has a name.
_PRINTABLE = re.compile(rb"[\t\n\r\x20-\x7e]{12,}")
# The same in UTF-16 of either byte order.
_PRINTABLE_WIDE = re.compile(rb"(?:[\t\n\r\x20-\x7e]\0){11,}[\t\n\r\x20-\x7e]?")
# How gzip and Zstandard data begin.
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x28\xb5\x2f\xfd")
_UNPRINTABLE = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")

# Compressed layers are read in pieces of this many bytes, which overlap by so many characters.
_PIECE = 1 << 22
_OVERLAP = 1 << 13
# Compressed bytes given to zlib at once; it copies what follows the end of a stream.
_FEED = 1 << 16


@dataclass
class _Layer:
    """Decoded text; character i comes from ``starts[i]`` to ``ends[i]`` of the original (None: itself)."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])

    def inner(self, text: str, starts: np.ndarray, ends: np.ndarray) -> _Layer:
        """A layer whose characters come from these places of this one."""
        return _Layer(text, starts, ends) if self.starts is None else _Layer(text, self.starts[starts], self.ends[ends - 1])


def _finds(text: str) -> Iterator[tuple[int, int, int]]:
    """Secrets in a text: start, place of the kind in KINDS, end."""
    lower = text.lower()
    if any(n in lower for n in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                yield m.start(), 0, m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield m.start(), 1, m.end()
    for m in _HEX.finditer(text):
        yield m.start(), 2, m.end()


def _unescape(layer: _Layer) -> _Layer:
    """Decode URL, Unicode, HTML and backslash escapes, keeping for each character the place it came from."""
    text = layer.text
    chars: list[str] = []
    starts, ends = array("q"), array("q")
    at = 0

    def plain(upto: int) -> None:
        chars.append(text[at:upto])
        starts.extend(range(at, upto))
        ends.extend(range(at + 1, upto + 1))

    for m in _ESCAPE.finditer(text):
        plain(m.start())
        at = m.end()
        if m["url"]:
            raw = bytes.fromhex(m["url"].replace("%", ""))
            try:
                decoded = raw.decode()
            except UnicodeDecodeError:
                decoded, raw = raw.decode("latin-1"), b""
            start = m.start()
            for c in decoded:
                end = start + 3 * (len(c.encode()) if raw else 1)
                chars.append(c)
                starts.append(start)
                ends.append(end)
                start = end
        elif m["named"]:
            chars.append(_NAMED.get(m["named"], m["named"][-1]))
            starts.append(m.start())
            ends.append(m.end())
        else:
            code = int(m["decimal"]) if m["decimal"] else int(m["braces"] or m["u"] or m["x"] or m["hex"], 16)
            chars.append(chr(code) if code < 0x110000 else "�")
            starts.append(m.start())
            ends.append(m.end())
    plain(len(text))
    return layer.inner("".join(chars), np.frombuffer(starts, np.int64), np.frombuffer(ends, np.int64))


def _readable(text: str) -> bool:
    return len(_UNPRINTABLE.findall(text)) * 20 <= len(text)


def _inflated(data: bytes | memoryview) -> Iterator[str]:
    """Text of gzip, zlib or Zstandard data in overlapping pieces; nothing if it is none of these."""
    if data[:4] == b"\x28\xb5\x2f\xfd":
        import io

        import zstandard

        source = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data))
        read, broken = source.read, zstandard.ZstdError
    elif data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and not (data[0] * 256 + data[1]) % 31:
        inflater, at = zlib.decompressobj(47), 0

        def read(n: int) -> bytes:
            nonlocal at
            out, more = b"", True
            while more and not out and not inflater.eof:
                piece = inflater.unconsumed_tail
                if not piece:
                    piece, at = data[at:at + _FEED], at + _FEED
                more = len(piece) > 0
                out = inflater.decompress(piece, n)
            return out

        broken = zlib.error
    else:
        return
    before = ""
    try:
        while piece := read(_PIECE):
            text = piece.decode("utf-8", "replace")
            yield before + text
            before = text[-_OVERLAP:]
    except broken:
        return


def _base64_runs(text: str) -> Iterator[re.Match]:
    """Runs in either base64 alphabet; those that are the same in both come once."""
    yield from _BASE64.finditer(text)
    if "-" in text or "_" in text:
        yield from (m for m in _BASE64_URL.finditer(text) if "-" in m[0] or "_" in m[0])


def _wrapped_runs(text: str, alphabet: str) -> Iterator[tuple[int, int]]:
    """Start and end of runs in a base64 alphabet that go on over line breaks and indentation."""
    at, start, end, lines = 0, 0, 0, 0
    for line in text.split("\n"):
        body = line.rstrip(" \t\r")
        inside = body.lstrip(" \t")
        rest = len(inside.lstrip(alphabet))
        if lines and rest < len(inside):
            end, lines = at + len(body) - rest, lines + 1
        if not lines or rest or not inside:
            if lines > 1:
                yield start, end
            start, end = at + len(body.rstrip(alphabet)), at + len(body)
            lines = int(start < end)
        at += len(line) + 1
    if lines > 1:
        yield start, end


def _printable(data: bytes) -> Iterator[tuple[str, np.ndarray, int]]:
    """Printable text among other bytes: the text, where each character starts, and its width in bytes."""
    for m in _PRINTABLE.finditer(data):
        yield m[0].decode(), np.arange(m.start(), m.end()), 1
    for m in _PRINTABLE_WIDE.finditer(data):
        yield m[0][::2].decode(), np.arange(m.start(), m.end(), 2), 2


def _shifted(layer: _Layer, start: int, body: str) -> Iterator[_Layer]:
    """Text in a base64 run on one line that is not text as a whole.

    Other characters of the alphabet can stand right before the encoded part, such
    as a path, so it is read from all four places in a group of characters. Text is
    taken wherever it is printable, and compressed data wherever it begins.
    """
    for turn in range(4):
        size = len(body) - turn
        size -= size % 4 == 1
        data = base64.b64decode(body[turn:turn + size] + "=" * (-size % 4))
        first = start + turn
        begins = {m.start() for m in _COMPRESSED.finditer(data)} | {0}
        for begin in sorted(begins - {0} if not turn else begins):
            for inner in _inflated(memoryview(data)[begin:]):
                yield layer.inner(inner, np.full(len(inner), first + begin * 4 // 3), np.full(len(inner), first + size))
        for inner, byte, width in _printable(data):
            yield layer.inner(inner, first + byte * 4 // 3, first + np.minimum(-(-(byte + width) * 4 // 3), size))


def _unwrapped(layer: _Layer, start: int, end: int) -> Iterator[_Layer]:
    """Text in a base64 run of several lines.

    Words before and after the encoded lines can be part of the run, so it is read
    from every line on: once for all lines that begin at the same one of four places
    in a group of characters. Text is taken wherever it is printable.
    """
    part = layer.text[start:end]
    places = np.flatnonzero(np.frombuffer(part.encode(), np.uint8) > 32) + start
    if len(places) < 16:
        return
    body = "".join(part.split()).replace("-", "+").replace("_", "/")
    lines = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    for turn in range(4):
        begins = lines[lines % 4 == turn].tolist()
        if not begins:
            continue
        first = begins[0]
        size = len(body) - first
        size -= size % 4 == 1
        data = base64.b64decode(body[first:first + size] + "=" * (-size % 4))
        for begin in begins:
            for inner in _inflated(memoryview(data)[(begin - first) // 4 * 3:]):
                yield layer.inner(inner, np.full(len(inner), places[begin]), np.full(len(inner), places[-1] + 1))
        for inner, byte, width in _printable(data):
            last = np.minimum(-(-(byte + width) * 4 // 3), size) - 1
            yield layer.inner(inner, places[first + byte * 4 // 3], places[first + last] + 1)


def _decoded(layer: _Layer) -> Iterator[_Layer]:
    """Layers one step inside this one."""
    text = layer.text
    if "%" in text or "\\" in text or "&" in text:
        if _ESCAPE.search(text):
            yield _unescape(layer)
    for m in _base64_runs(text):
        body = m[0].rstrip("=").replace("-", "+").replace("_", "/")
        body = body[:len(body) - (len(body) % 4 == 1)]
        try:
            data = base64.b64decode(body + "=" * (-len(body) % 4))
        except binascii.Error:
            continue
        start, end = layer.span(m.start(), m.end())
        for inner in _inflated(data):
            yield _Layer(inner, np.full(len(inner), start), np.full(len(inner), end))
        try:
            inner = data.decode()
        except UnicodeDecodeError:
            inner = ""
        if inner and _readable(inner):
            ends = np.cumsum([len(c.encode()) for c in inner])
            begins = np.append(0, ends[:-1])
            yield layer.inner(inner, m.start() + begins * 4 // 3, m.start() + np.minimum(-(-ends * 4 // 3), len(m[0])))
        else:
            yield from _shifted(layer, m.start(), m[0].rstrip("=").replace("-", "+").replace("_", "/"))
    if "\n" in text:
        for start, end in _wrapped_runs(text, _ALPHABET):
            yield from _unwrapped(layer, start, end)
        if "-" in text or "_" in text:
            for start, end in _wrapped_runs(text, _ALPHABET_URL):
                if "-" in text[start:end] or "_" in text[start:end]:
                    yield from _unwrapped(layer, start, end)


def scan(text: str) -> list[tuple[int, int, int, int]]:
    """All secrets of a text: start, kind, end and the number of encodings around it; each place and kind once."""
    found: dict[tuple[int, int, int], int] = {}
    seen: set[bytes] = set()
    worklist = [iter([_Layer(text)])]
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
            continue
        depth = len(worklist) - 1
        if depth:
            key = hashlib.blake2b(repr(layer.span(0, len(layer.text))).encode() + layer.text.encode("utf-8", "replace"),
                                  digest_size=16).digest() if layer.text else b""
            if not layer.text or key in seen:
                continue
            seen.add(key)
        for start, kind, end in _finds(layer.text):
            first, last = layer.span(start, end)
            place = first, kind, last
            found[place] = min(depth, found.get(place, depth))
        worklist.append(_decoded(layer))
    return [(*place, depth) for place, depth in sorted(found.items())]


_SECRETS = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layers", pa.int32())]))


def secrets_in(spark: SparkSession, text: Column) -> Column:
    """Per text an array of secrets: ``kind``, ``start``, ``end`` and ``layers``.

    Places are code points of the text, the end exclusive, sorted by start, then
    kind. ``layers`` counts the encodings that hide the secret, 0 for none.
    Null and empty texts have none.
    """
    ship_package(spark)

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,layers:int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([
                [{"kind": KINDS[k], "start": s, "end": e, "layers": n} for s, k, e, n in scan(t.as_py() or "")]
                for t in batch
            ], _SECRETS)

    return find(text)
