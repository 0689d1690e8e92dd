"""String helpers. Case conversion is ASCII-only, so codes and keys never depend on Unicode case folding."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column | str) -> Column:
    return F.when(_is_ascii(text), F.upper(text)).otherwise(
        F.translate(text, ascii_lowercase, ascii_uppercase)
    )


def ascii_lower(text: Column | str) -> Column:
    return F.when(_is_ascii(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def page_path(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def _is_ascii(text: Column | str) -> Column:
    """Check for ASCII-only text, the common case, where ``upper`` and ``lower`` are much faster than ``translate``."""
    return F.octet_length(text) == F.length(text)
