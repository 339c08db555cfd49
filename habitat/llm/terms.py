"""Terms: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

# What each UTF-8 byte of a text becomes; a space stands between terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def term_bytes(text: str | None) -> bytes:
    """The text's terms in UTF-8, with nothing but spaces between them; a null text has none."""
    return (text or "").encode().translate(TERM_BYTES)
