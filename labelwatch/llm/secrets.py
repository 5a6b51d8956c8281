"""Find secrets in documents, also inside encoded parts.

A worklist starts with the text itself. Each layer is searched for secrets and for encoded parts:
URL escapes, Unicode escapes, base64 and compressed data. What they decode to joins the worklist,
until nothing new appears; a layer that was seen before is not searched again. Every character
of a layer knows the place in the document that it came from, so spans are always those of the
document.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("password", "passwd", "secret", "token", "api")
#: Runs that can be long hex numbers or base64.
_LONG = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
#: Characters unpacked from compressed data at a time, and those that the next piece repeats.
PIECE, OVERLAP = 1 << 22, 1 << 12


class Layer(NamedTuple):
    """Decoded text, and for each character the part of the document it came from."""

    text: str
    start: np.ndarray | None  #: None for the document itself
    end: np.ndarray | None
    decoded: np.ndarray | None  #: characters that an escape in this layer stood for; None: all

    def span(self, low: int, high: int) -> tuple[int, int]:
        return (low, high) if self.start is None else (int(self.start[low]), int(self.end[high - 1]))


def base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets written out in ``text``: kind, start, end; leftmost and apart within a kind."""
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if m.end() - m.start(1) >= 6:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", m.start(), m.end()
    for run in _LONG.finditer(text):
        if run.end() - run.start() >= 24:
            for m in _HEX.finditer(text, run.start(), run.end()):
                yield "hex", m.start(), m.end()


def find_secrets(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The secrets written out in a text, and those with the ones from encoded parts added.

    Spans are in code points, ordered by start, then kind, then end. Null counts as empty.
    """
    text = text or ""
    base = list(base_spans(text))
    found, seen, work = set(base), {hash(text)}, list(_decoded(Layer(text, None, None, None)))
    while work:
        layer = work.pop()
        # The same text from another place is another secret; a loop comes back to the same place.
        known = hash((layer.text, layer.span(0, len(layer.text))))
        if known in seen:
            continue
        seen.add(known)
        for kind, low, high in base_spans(layer.text):
            if layer.decoded is None or layer.decoded[low:high].any():
                found.add((kind, *layer.span(low, high)))
        work += _decoded(layer)
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    return sorted(base, key=order), sorted(found, key=order)


def _decoded(layer: Layer) -> Iterator[Layer]:
    if "%" in layer.text:
        yield from _unescaped(layer, _URL, _from_url)
    if "\\" in layer.text:
        yield from _unescaped(layer, _UNICODE, _from_unicode)
    for run in _LONG.finditer(layer.text):
        yield from _from_base64(layer, run)


def _unescaped(layer: Layer, pattern: re.Pattern, decode) -> Iterator[Layer]:
    """The whole layer with its escapes replaced, for secrets that are escaped in part."""
    parts, low, high, new, at = [], [], [], [], 0
    for m in pattern.finditer(layer.text):
        text, offsets = decode(m.group())
        for piece, starts, ends, fresh in (
            (layer.text[at : m.start()], np.arange(at, m.start()), np.arange(at, m.start()), False),
            (text, m.start() + offsets[:-1], m.start() + offsets[1:] - 1, True),
        ):
            parts.append(piece)
            low.append(starts)
            high.append(ends)
            new.append(np.full(len(piece), fresh))
        at = m.end()
    if not parts:
        return
    rest = np.arange(at, len(layer.text))
    low, high = np.concatenate([*low, rest]).astype(np.int64), np.concatenate([*high, rest]).astype(np.int64)
    start, end = (low, high + 1) if layer.start is None else (layer.start[low], layer.end[high])
    yield Layer("".join([*parts, layer.text[at:]]), start, end, np.concatenate([*new, np.zeros(len(rest), bool)]))


def _from_url(escapes: str) -> tuple[str, np.ndarray]:
    text = bytes.fromhex(escapes.replace("%", "")).decode("utf-8", "replace")
    widths = [3 * len(c.encode()) for c in text]
    if sum(widths) != len(escapes):  # invalid UTF-8: one character for each escape
        text, widths = bytes.fromhex(escapes.replace("%", "")).decode("latin-1"), [3] * (len(escapes) // 3)
    return text, np.cumsum([0, *widths])


def _from_unicode(escapes: str) -> tuple[str, np.ndarray]:
    found = list(_ESCAPE.finditer(escapes))
    text, widths = [], []
    for m in found:
        code = int(m[1] or m[2], 16)
        if 0xDC00 <= code < 0xE000 and text and 0xD800 <= ord(text[-1]) < 0xDC00:  # the second half of a pair
            text[-1] = chr(0x10000 + ((ord(text[-1]) - 0xD800) << 10) + code - 0xDC00)
            widths[-1] += len(m[0])
        else:
            text.append(chr(code))
            widths.append(len(m[0]))
    return "".join(text), np.cumsum([0, *widths])


def _from_base64(layer: Layer, run: re.Match) -> Iterator[Layer]:
    code = run.group().rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(code + "=" * (-len(code) % 4))
    except (binascii.Error, ValueError):
        return
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] * 256 + data[1]) % 31 == 0:
        low, high = layer.span(*run.span())
        for text in _unpacked(data):
            yield Layer(text, np.full(len(text), low), np.full(len(text), high), None)
        return
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return
    if text and sum(c.isprintable() or c.isspace() for c in text) == len(text):
        at = np.cumsum([0, *(len(c.encode()) for c in text)])
        # Three bytes are four characters of base64: a byte begins in one of them and ends in the next.
        low, high = run.start() + at[:-1] * 4 // 3, run.start() + (at[1:] * 4 - 1) // 3
        high = np.minimum(high, run.end() - 1)
        start, end = (low, high + 1) if layer.start is None else (layer.start[low], layer.end[high])
        yield Layer(text, start, end, None)


def _unpacked(data: bytes) -> Iterator[str]:
    """The text in gzip or zlib data, piece by piece, so that memory stays bounded."""
    stream, before = zlib.decompressobj(wbits=47), ""
    try:
        while data and not stream.eof:
            text = before + stream.decompress(data, PIECE).decode("utf-8", "replace")
            data, before = stream.unconsumed_tail, text[-OVERLAP:]
            if text:
                yield text
    except zlib.error:
        return


def joined(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end`` of each span, with commas."""
    return ",".join(f"{kind}:{low}:{high}" for kind, low, high in spans)
