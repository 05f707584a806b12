"""Text cleanup expressions for code-list lines and raw fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the ends of code-list keys and labels.
OUTER_BLANKS = " \t"


def strip_blanks(c: Column) -> Column:
    """Strip outer spaces and tabs (plain ``trim`` would leave tabs)."""
    return F.btrim(c, F.lit(OUTER_BLANKS))


def unquote_strip(c: Column) -> Column:
    """Delete every apostrophe, then strip outer spaces and tabs."""
    return strip_blanks(replace_chars(c, {"'": ""}))


def unquote_commas_strip(c: Column) -> Column:
    """Delete apostrophes and turn each comma into one space, then strip."""
    return strip_blanks(replace_chars(c, {"'": "", ",": " "}))


def split_at_first(c: Column, sep: str) -> tuple[Column, Column]:
    """The text before and after the first ``sep`` (a literal character)."""
    parts = F.split(c, "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep, 2)
    return F.get(parts, 0), F.get(parts, 1)


def is_blank(c: Column) -> Column:
    """True for an empty or whitespace-only line."""
    return c.rlike(r"^\s*$")


def has_visible_char(c: Column) -> Column:
    """True when the text holds a character other than space or tab."""
    return c.rlike(r"[^ \t]")


def split_fields(c: Column, sep: str) -> Column:
    """``c`` split on the literal separator ``sep`` into an array of fields (all of them)."""
    return F.split(c, "".join("\\" + ch if ch in ".^$|?*+()[]{}\\" else ch for ch in sep), -1)


def field(parts: Column, index: int) -> Column:
    """The ``index``-th field (0-based) of a split, null when there are fewer fields."""
    return F.get(parts, index)


def field_count(parts: Column) -> Column:
    return F.size(parts)


def replace_chars(c: Column, mapping: dict[str, str]) -> Column:
    """Replace single characters: each key becomes its value, or is deleted when the value is ''."""
    kept = [(k, v) for k, v in mapping.items() if v]
    deleted = [k for k, v in mapping.items() if not v]
    return F.translate(c, "".join(k for k, _ in kept) + "".join(deleted), "".join(v for _, v in kept))


def concat_fields(cols: list[Column], sep: str) -> Column:
    """Fields joined into one delimited record; a null field stays in place as an empty field."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
