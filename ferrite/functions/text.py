"""Text helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces, tabs, carriage returns, line feeds, form feeds and vertical tabs.
EDGE_WHITESPACE = " \t\r\n\f\u000B"


def strip_ws(col: Column, characters: str = EDGE_WHITESPACE) -> Column:
    """Remove white space (space, tab, CR, LF, FF, VT, or only ``characters``) from both ends.

    ``F.trim`` without a character set only removes spaces, so tabs and
    carriage returns of dirty log lines would survive it; with the set it
    is a plain scan from both ends, no regular expression.
    """
    return F.trim(col, F.lit(characters))


def split_literal(col: Column, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``, keeping empty fields.

    ``F.split`` takes a regular expression; quoting the separator makes
    characters such as ``|`` or ``.`` literal. A NULL input gives NULL.
    """
    return F.split(col, re.escape(sep), -1)
