"""String helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def concat(*fields) -> Column:
    """Concatenation; any NULL part gives NULL."""
    return F.concat(*[_c(f) for f in fields])


def length(expression) -> Column:
    """Character (code point) count."""
    return F.length(_c(expression))


def position(substring_text: str, string_text) -> Column:
    """1-based position of a literal substring, 0 when absent."""
    return F.locate(substring_text, _c(string_text))


def replace(field, old_chars: str, new_chars: str) -> Column:
    """Literal replace-all."""
    return F.replace(_c(field), F.lit(old_chars), F.lit(new_chars))


def right(string_text, length_expression) -> Column:
    n = length_expression if isinstance(length_expression, Column) else F.lit(length_expression)
    return F.right(_c(string_text), n)


def split_part(string_text, delimiter_text: str, part_number: int) -> Column:
    """n-th field by a literal delimiter; '' when out of range."""
    return F.split_part(_c(string_text), F.lit(delimiter_text), F.lit(part_number))


def safe_cast(field, type_: str, strict: bool = True) -> Column:
    """Plain cast (fails on bad input) or, with ``strict=False``, NULL on bad input."""
    c = _c(field)
    return c.cast(type_) if strict else c.try_cast(type_)


def cast_bool_to_text(field) -> Column:
    c = _c(field)
    return F.when(c, F.lit("true")).when(~c, F.lit("false"))


def regexp_instr(source_value, regexp: str, flags: str = "") -> Column:
    """Match indicator: 1-based start of the first match, 0 for none or NULL."""
    pattern = f"(?{flags}){regexp}" if flags else regexp
    return F.coalesce(F.regexp_instr(_c(source_value), F.lit(pattern)), F.lit(0))


def text_after(column, marker: str) -> Column:
    """Text after the first ``marker``; '' when absent, NULL for NULL."""
    c = _c(column)
    pos = F.locate(marker, c)
    return F.when(pos > 0, c.substr(pos + F.lit(len(marker)), F.length(c))).otherwise(
        F.when(c.isNotNull(), F.lit("")))


def strip_chars(column, chars: str) -> Column:
    """Remove every occurrence of the listed characters."""
    cls = "".join("\\" + ch if ch in "\\^]-[" else ch for ch in chars)
    return F.regexp_replace(_c(column), f"[{cls}]", "")
