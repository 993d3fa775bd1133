"""Terms of a text: runs of digits, letters and all characters beyond ASCII, with only A-Z lower-cased."""

from __future__ import annotations

# ASCII bytes that belong to no term become blanks; bytes of longer characters stay as they are.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms in order of their places, as UTF-8."""
    return text.encode().translate(_FOLD).split()
