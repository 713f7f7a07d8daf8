"""Words of texts: runs of ASCII letters and digits and of characters beyond ASCII."""

from __future__ import annotations

_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_TABLE = bytes(low if low in _WORD_BYTES else 32
               for low in (ord(chr(byte).lower()) if byte < 128 else byte for byte in range(256)))


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, with A-Z in lower case; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()
