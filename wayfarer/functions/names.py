"""Column-name rules for columnar storage."""

from __future__ import annotations

# Characters deleted from column names; spaces become underscores, hyphens stay.
DELETED_NAME_CHARS = ",;{}()="


def sanitize_name(name: str) -> str:
    """Lower-case, spaces to '_', and ``,;{}()=`` deleted ('Median Age' gives 'median_age')."""
    out = name.lower().replace(" ", "_")
    return "".join(ch for ch in out if ch not in DELETED_NAME_CHARS)


def sanitize_names(names: list[str]) -> list[str]:
    """Sanitize every name; raise when two names would collide."""
    out = [sanitize_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, clean in zip(names, out):
        if clean in seen:
            raise ValueError(f"column names {seen[clean]!r} and {original!r} both sanitize to {clean!r}")
        seen[clean] = original
    return out
