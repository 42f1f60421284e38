"""CSV text as column expressions: splitting a text into records at line
ends outside quotes, and a record into fields.

Dialect: comma delimiter, CRLF or LF between records. A double quote opens quoting only as the first character
of a field. Inside, commas and line ends are text and two quotes mean one; any other quote ends quoting, and
what follows it still belongs to the field. Elsewhere quotes are ordinary characters, so
a stray one harms its own field only. Patterns use
possessive quantifiers so the JVM's regex engine never backtracks over long
fields.

A text may start anywhere in a file. The state there is written as the shortest text that leads to it: nothing at the start of
a field, ``x`` within plain text, a quote within quotes, and two quotes after a quote that may end them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATES = ("", "x", '"', '""')

QUOTED = r'"(?:[^"]++|"")*+'  # without the quote that ends it
FIELD = rf'(?:{QUOTED}(?:"[^,\n]*+|\z)|[^",\n][^,\n]*+|)'
# Up to and including the next line end outside quotes, or the end of the text
RECORD_PIECE = rf"(?:{FIELD},)*+{FIELD}(?:\n|\z)"
ENDED_RECORD = rf"\A(?:{FIELD},)*+{FIELD}\n\z"
FIELDS_BEFORE = rf"\A(?:{FIELD},)*+"


def record_pieces(text: Column, state: Column) -> Column:
    """Split ``text``, which starts in ``state``, after every line end outside quotes. Empty pieces are dropped."""
    pieces = F.regexp_extract_all(F.concat(state, text), F.lit(RECORD_PIECE), 0)
    first = F.substring(F.element_at(pieces, 1), F.length(state) + 1, F.lit(1 << 30))
    return F.filter(F.concat(F.array(first), F.slice(pieces, 2, 1 << 30)), lambda p: F.length(p) > 0)


def first_piece(text: Column, state: Column) -> Column:
    """The first piece of ``text``. Reads only that far."""
    return F.substring(F.regexp_extract(F.concat(state, text), r"\A" + RECORD_PIECE, 0), F.length(state) + 1, F.lit(1 << 30))


def passed_through(text: Column, state: Column) -> Column:
    """What reading ``text`` from ``state`` on does: ``ends``, the records that end in it, ``ended``, whether its
    last character ends one, and ``state``, the state behind it."""
    pieces = F.filter(F.regexp_extract_all(F.concat(state, text), F.lit(RECORD_PIECE), 0), lambda p: F.length(p) > 0)
    last = F.coalesce(F.try_element_at(pieces, F.lit(-1)), F.lit(""))
    ended = last.rlike(ENDED_RECORD)
    field = F.regexp_replace(last, FIELDS_BEFORE, "")
    behind = F.when(ended | (field == ""), "").when(~field.startswith('"'), "x")
    behind = behind.when(field.rlike(rf"\A{QUOTED}\z"), '"').when(field.rlike(rf'\A{QUOTED}"\z'), '""').otherwise("x")
    return F.struct((F.size(pieces) - F.when(ended, 0).otherwise(F.least(F.size(pieces), F.lit(1)))).alias("ends"), ended.alias("ended"), behind.alias("state"))


def split_fields(record: Column) -> Column:
    """Fields of one record as strings, its line end left out; quoting is undone; empty fields are ''. An empty line has no
    fields. The end of the text closes what is open."""
    ended = record.endswith("\n") & record.rlike(ENDED_RECORD)
    line = F.when(ended, F.regexp_replace(record, r"\r?\n\z", "")).otherwise(record)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), 1)
    inside = rf'\A"((?:[^"]++|"")*+)"?([\s\S]*)\z'

    def plain(field: Column) -> Column:
        undone = F.concat(F.replace(F.regexp_extract(field, inside, 1), F.lit('""'), F.lit('"')), F.regexp_extract(field, inside, 2))
        return F.when(field.startswith('"'), undone).otherwise(field)

    return F.when(F.length(line) == 0, F.array().cast("array<string>")).otherwise(F.transform(raw, plain))
