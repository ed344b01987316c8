"""Column expressions for the delimited text of ridership exports.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so the work stays inside the JVM and whole-stage code generation.
Regular expressions are Java patterns, evaluated by Spark's ``split``,
``rlike`` and ``regexp_*`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma separates two fields only when an even number of double quotes
# follows it up to the end of the line.  Possessive quantifiers keep the
# look-ahead linear in the rest of the line.
FIELD_SEPARATOR = r',(?=[^"]*+(?:"[^"]*+"[^"]*+)*+\z)'

# Marks separating commas before a plain split; lines that already contain
# it fall back to the look-ahead split.
_MARK = "\ue000"

# Characters removed from both ends of a field: every code point up to U+0020.
EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# One double quote at the very start and one at the very end, independently.
EDGE_QUOTE = r'\A"|"\z'

# A value that counts as missing: only blanks, or the words null / none in any
# letter case, compared without trimming.
MISSING_VALUE = r"(?i)\A(?:[\x00-\x20]*|null|none)\z"

# A strict decimal integer: optional sign, then ASCII digits only.
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column) -> Column:
    """Split a raw line into its positional fields.

    A comma separates when an even number of double quotes follows it to the
    end of the line.  Quotes stay in the fields, nothing is trimmed and empty
    fields (trailing ones too) are kept, so ``array_join(fields, ',')`` gives
    the line back.  An empty line yields one empty field.

    The look-ahead form of the rule rescans the rest of the line at every
    comma, which is quadratic on long quoted values.  This form is linear:
    cut the line at its quotes; counted from the right, the pieces at even
    positions have an even number of quotes after them, so exactly their
    commas separate.  Those commas are marked, the pieces joined back and the
    line split at the marks.  Lines without quotes take a plain split.
    """
    c = _col(line)
    pieces = F.reverse(F.split(c, '"', -1))
    marked = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit(_MARK))).otherwise(p))
    joined = F.array_join(F.reverse(marked), '"')
    return (
        F.when(~c.contains('"'), F.split(c, ",", -1))
        .when(c.contains(_MARK), split_fields_lookahead(c))
        .otherwise(F.split(joined, _MARK, -1))
    )


def split_fields_lookahead(line: str | Column) -> Column:
    """:func:`split_fields` written as the look-ahead rule itself."""
    return F.split(_col(line), FIELD_SEPARATOR, -1)


def split_plain(line: str | Column) -> Column:
    """Split at every comma, with no quote handling and no trimming."""
    return F.split(_col(line), ",", -1)


def normalize_field(value: str | Column) -> Column:
    """Trim code points up to U+0020 from both ends, then drop one leading and
    one trailing double quote.  Doubled quotes are not unescaped and nothing
    is trimmed a second time, so ``" 7 "`` becomes `` 7 ``."""
    trimmed = F.regexp_replace(_col(value), EDGE_BLANKS, "")
    return F.regexp_replace(trimmed, EDGE_QUOTE, "")


def is_missing(value: str | Column) -> Column:
    """True for SQL NULL, blank text, or ``null`` / ``none`` in any case."""
    c = _col(value)
    return c.isNull() | c.rlike(MISSING_VALUE)


def parse_int32(value: str | Column) -> Column:
    """Strict signed 32-bit integer, or NULL.

    Accepts a leading ``+`` or ``-`` and leading zeros; rejects padding,
    decimals, separators, non-ASCII digits and values out of range."""
    c = _col(value)
    return F.when(c.rlike(STRICT_INTEGER), c.try_cast("int"))


def join_fields(*cols: str | Column) -> Column:
    """Comma-join values as text with no quoting or escaping."""
    return F.concat_ws(",", *[_col(c).cast("string") for c in cols])
