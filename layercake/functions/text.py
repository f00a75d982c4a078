"""Text cleanup expressions that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense plus the four information-separator
# controls, i.e. every code point Python's str.isspace accepts (all lie below
# U+3001). Spark's trim() only removes ASCII spaces, so names padded with
# tabs, no-break or ideographic spaces would survive it.
WHITE_SPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
# A run of those characters, as a Java regular expression.
INNER_SPACE = r"(?U)[\s\x1c-\x1f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edge_space(c: Column | str) -> Column:
    """Remove white space at both ends of a string; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def fill_null_text(c: Column | str, value: str = "") -> Column:
    """A missing text becomes ``value`` (the empty string by default)."""
    return F.coalesce(_col(c), F.lit(value))


def join_names(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, edges stripped.

    A NULL part makes the whole name NULL (``concat`` semantics), which is why
    callers fill missing names with '' before a join and leave unmatched rows
    NULL after it.
    """
    return strip_edge_space(F.concat(_col(first), F.lit(" "), _col(last)))


def casefold_spaces(c: Column | str) -> Column:
    """Edges stripped, inner white-space runs collapsed to one space, case folded (ß as ss)."""
    return F.lower(F.upper(F.regexp_replace(strip_edge_space(c), INNER_SPACE, " ")))


def email_domain(c: Column | str) -> Column:
    """Text after the last '@', trimmed and lower-cased; NULL without an '@'."""
    e = _col(c)
    return F.when(
        F.instr(e, "@") > 0,
        F.lower(strip_edge_space(F.substring_index(e, "@", -1))),
    )
