"""Folding source column names into target identifiers.

Rule: lower-case the whole name (Unicode lower-casing), then spell the
Norwegian letters in ASCII: æ -> ae, ø -> o, å -> a. The result is valid only
when it is an ASCII identifier ``[a-z_][a-z0-9_]*``; nothing is trimmed.

The rule exists twice: as a Python function for the columns of one
DataFrame (a handful of names on the driver) and as a Column expression for
tables of column descriptions. Tests check that both agree.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that fold to ASCII, in the order the rule applies them.
LETTER_FOLDS = (("æ", "ae"), ("ø", "o"), ("å", "a"))

IDENTIFIER = r"^[a-z_][a-z0-9_]*\z"
_IDENTIFIER_RE = re.compile(r"[a-z_][a-z0-9_]*")


def fold_name(name: str) -> str | None:
    """Fold one name; ``None`` when it cannot become an ASCII identifier."""
    folded = name.lower()
    for letter, ascii_text in LETTER_FOLDS:
        folded = folded.replace(letter, ascii_text)
    return folded if _IDENTIFIER_RE.fullmatch(folded) else None


def folded_name(col: Column) -> Column:
    """Column form of :func:`fold_name`: the folded text, valid or not."""
    out = F.lower(col)
    for letter, ascii_text in LETTER_FOLDS:
        out = F.replace(out, F.lit(letter), F.lit(ascii_text))
    return out


def is_identifier(col: Column) -> Column:
    return col.rlike(IDENTIFIER)


def fold_name_or_null(col: Column) -> Column:
    folded = folded_name(col)
    return F.when(is_identifier(folded), folded)


def fold_names(names: list[str]) -> list[str]:
    """Fold the column names of one table; raise on invalid or colliding names."""
    out: list[str] = []
    seen: dict[str, str] = {}
    for name in names:
        folded = fold_name(name)
        if folded is None:
            raise ValueError(f"column name {name!r} cannot be folded to an ASCII identifier")
        if folded in seen:
            raise ValueError(f"column names {seen[folded]!r} and {name!r} both fold to {folded!r}")
        seen[folded] = name
        out.append(folded)
    return out
