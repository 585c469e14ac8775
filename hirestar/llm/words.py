"""Words of a text as bytes: lower-cased runs of ASCII letters and digits and
of all characters beyond ASCII.

Texts stay UTF-8 throughout.  Every byte of a character beyond ASCII is 0x80 or
more, so one byte table finds the same words as a character pattern would.
"""

from __future__ import annotations

import pyarrow as pa

_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256))


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as bytes; a null reads as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def normal(text: bytes) -> bytes:
    """Words in lower case with everything between them turned into spaces."""
    return text.translate(_TABLE)


def words(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()
