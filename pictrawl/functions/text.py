"""String helpers shared by the other Column functions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python treats as whitespace; the last one is the ideographic space.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in the given order, each in one pass."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def before_first(text: Column, separator: str) -> Column:
    """Return the text before the first ``separator``, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def after_last(text: Column, separator: str) -> Column:
    """Return the text after the last ``separator``, or the whole string if there is none."""
    return F.substring_index(text, separator, -1)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be negated and reported safely."""
    return F.coalesce(condition, F.lit(False))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip the byte order mark. Returns null for invalid UTF-8."""
    return F.regexp_replace(
        F.try_validate_utf8(content.cast("string")), r"\A\x{FEFF}", ""
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
