"""Decode baseline greyscale JPEG images to NumPy arrays.

For image models that take undecoded bytes, on workers without an imaging library.
Progressive, arithmetic-coded and colour images are not supported.
"""

from __future__ import annotations

import numpy as np


def _zigzag() -> np.ndarray:
    """Row-major place of each coefficient in stored order: along the diagonals, turning."""
    cells = [(r, c) for r in range(8) for c in range(8)]
    cells.sort(key=lambda rc: (sum(rc), rc[0] if sum(rc) % 2 else rc[1]))
    return np.array([8 * r + c for r, c in cells])


_PLACES = _zigzag()
#: Rows are the cosine waves of the 8-point transform.
_WAVES = np.cos(np.outer(np.arange(8), 2 * np.arange(8) + 1) * np.pi / 16) * np.where(np.arange(8) == 0, np.sqrt(1 / 8), 0.5)[:, None]


def _codes(segment: bytes) -> dict[int, dict[tuple[int, int], int]]:
    """Huffman tables of a DHT segment: table id -> (code length, code) -> symbol."""
    tables, at = {}, 0
    while at < len(segment):
        table, symbols, code = {}, at + 17, 0
        for length, count in enumerate(segment[at + 1 : at + 17], 1):
            for _ in range(count):
                table[length, code] = segment[symbols]
                symbols, code = symbols + 1, code + 1
            code <<= 1
        tables[segment[at]] = table
        at = symbols
    return tables


class _Bits:
    """Entropy-coded data, read bit by bit."""

    def __init__(self, data: bytes):
        data = data.replace(b"\xff\x00", b"\xff")
        self.value, self.left = int.from_bytes(data), 8 * len(data)

    def take(self, n: int) -> int:
        if n > self.left:
            raise ValueError("image data end early")
        self.left -= n
        return self.value >> self.left & (1 << n) - 1

    def symbol(self, table: dict[tuple[int, int], int]) -> int:
        code = 0
        for length in range(1, 17):
            code = code << 1 | self.take(1)
            if (length, code) in table:
                return table[length, code]
        raise ValueError("unknown code in image data")

    def signed(self, n: int) -> int:
        value = self.take(n) if n else 0
        return value if not n or value >> n - 1 else value - (1 << n) + 1


def decode_grey(content: bytes) -> np.ndarray:
    """Grey levels (uint8, height x width) of a JPEG image; ValueError for any other content."""
    if content[:2] != b"\xff\xd8":
        raise ValueError("not a JPEG image")
    at, steps, codes, frame, restart = 2, {}, {}, None, 0
    while True:
        if len(content) < at + 4 or content[at] != 0xFF:
            raise ValueError("incomplete image")
        kind, size = content[at + 1], int.from_bytes(content[at + 2 : at + 4])
        segment, at = content[at + 4 : at + 2 + size], at + 2 + size
        if len(segment) != size - 2:
            raise ValueError("incomplete image")
        if kind == 0xDB:
            while segment:
                wide = 1 + (segment[0] >> 4)
                steps[segment[0] & 15] = np.frombuffer(segment, f">u{wide}", 64, 1).astype(float)
                segment = segment[1 + 64 * wide :]
        elif kind == 0xC4:
            codes |= _codes(segment)
        elif kind == 0xDD:
            restart = int.from_bytes(segment)
        elif kind in (0xC0, 0xC1):
            frame = segment
        elif 0xC2 <= kind <= 0xCF:
            raise ValueError("not a baseline image")
        elif kind == 0xDA:
            break
    if frame is None or frame[0] != 8 or frame[5] != 1:
        raise ValueError("not an 8-bit greyscale image")
    end = content.rfind(b"\xff\xd9")
    if end < at:
        raise ValueError("incomplete image")
    height, width = int.from_bytes(frame[1:3]), int.from_bytes(frame[3:5])
    first, later = codes.get(segment[2] >> 4), codes.get(16 | segment[2] & 15)
    if not height or not width or first is None or later is None or frame[8] not in steps:
        raise ValueError("incomplete image")
    rows, columns = -(-height // 8), -(-width // 8)
    blocks = np.zeros((rows * columns, 64))
    parts = _restarted(content[at:end]) if restart else [content[at:end]]
    for n, part in enumerate(parts):
        bits, level = _Bits(part), 0
        for block in blocks[n * restart : (n + 1) * restart] if restart else blocks:
            level += bits.signed(bits.symbol(first))
            block[0] = level
            k = 1
            while k < 64 and (symbol := bits.symbol(later)):
                k += symbol >> 4
                if k > 63:
                    raise ValueError("too many values in a block")
                block[k] = bits.signed(symbol & 15)
                k += 1
    if restart and len(parts) * restart < len(blocks):
        raise ValueError("incomplete image")
    waves = np.zeros_like(blocks)
    waves[:, _PLACES] = blocks * steps[frame[8]]
    levels = _WAVES.T @ waves.reshape(-1, 8, 8) @ _WAVES + 128
    image = levels.reshape(rows, columns, 8, 8).swapaxes(1, 2).reshape(8 * rows, 8 * columns)
    return np.clip(np.rint(image), 0, 255).astype(np.uint8)[:height, :width]


def _restarted(data: bytes) -> list[bytes]:
    """Image data cut at its restart marks (FF D0 to FF D7)."""
    cuts = [n for n in range(len(data) - 1) if data[n] == 0xFF and 0xD0 <= data[n + 1] <= 0xD7]
    return [data[a:b] for a, b in zip([0, *(n + 2 for n in cuts)], [*cuts, len(data)])]
