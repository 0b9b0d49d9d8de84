"""Text expressions: name normalisation and blank checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as blanks around a text value: space, tab and newline.
BLANKS = (" ", "\t", "\n")


def normalized_name(name: Column | str) -> Column:
    """Outer blanks removed, inner runs of blanks made one space, lower-cased."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def is_padded(text: Column | str) -> Column:
    """True when the value starts or ends with a blank."""
    c = F.col(text) if isinstance(text, str) else text
    return F.substring(c, 1, 1).isin(*BLANKS) | F.substring(c, -1, 1).isin(*BLANKS)
