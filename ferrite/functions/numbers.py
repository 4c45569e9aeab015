"""Strict number parsing: text that is not exactly a number becomes NULL.

ANSI mode makes a plain cast of bad text fail the whole job, so every parser
here checks the shape first and uses ``try_cast`` for range overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+\z"


def digits_to_int(col: Column, trim_spaces: bool = True) -> Column:
    """Integer of text made of ASCII digits only (after trimming spaces), else NULL."""
    text = F.trim(col) if trim_spaces else col
    return F.when(text.rlike(_DIGITS), text.try_cast("int"))
