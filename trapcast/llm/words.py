"""Words of a text as the corpus operators count them."""

from __future__ import annotations


def folded_words(text: str | None) -> list[bytes]:
    """Runs of bytes without ASCII white space, A-Z lowered and other letters kept; none for null."""
    return text.encode().lower().split() if text else []
