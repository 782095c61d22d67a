"""Column-name cleaning for landed feeds."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# ASCII white space: blank, tab, line feed, carriage return, form feed and
# vertical tab.  A no-break space and other non-ASCII spaces are kept.
_ASCII_SPACE = re.compile(r"\s", re.ASCII)


def clean_header_names(names) -> list[str]:
    """Replace each ASCII white-space character in every name with ``_``.

    Nothing is trimmed, collapsed or lower-cased: two blanks give two
    underscores.  Raises ValueError naming the originals when two names become
    equal, since such a table cannot be stored.
    """
    cleaned = [_ASCII_SPACE.sub("_", n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, cleaned):
        if new in seen:
            raise ValueError(
                f"column names {seen[new]!r} and {original!r} both become {new!r}"
            )
        seen[new] = original
    return cleaned


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` at once with :func:`clean_header_names`."""
    return df.toDF(*clean_header_names(df.columns))
