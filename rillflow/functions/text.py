"""Text steps: tokenising, control-character scrubbing and message rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word token: a maximal run of ASCII letters, ASCII digits and underscore.
WORD_PATTERN = "[A-Za-z0-9_]+"

# Tab, line feed and carriage return: removed from names and keywords before loading.
CONTROL_CHARS = "\t\n\r"


def tokenize(df: DataFrame, text: str = "text", keep: list[str] | None = None,
             pattern: str = WORD_PATTERN) -> DataFrame:
    """One row per token occurrence: the kept columns, ``pos`` (0-based), ``token`` and ``n = 1``.

    The whole text is tokenised; rows with null or token-free text give no rows.
    """
    keep = keep or []
    tokens = F.regexp_extract_all(F.col(text), F.lit(pattern), 0)
    return (df.select(*keep, F.posexplode(tokens).alias("pos", "token"))
              .select(*keep, F.col("pos").cast("int").alias("pos"), "token", F.lit(1).alias("n")))


def scrub(col: Column | str) -> Column:
    """Removes tabs, line feeds and carriage returns; keeps every other character."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, CONTROL_CHARS, "")


_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def render(template: str) -> Column:
    """Fills ``{column}`` placeholders with column values as text; a null is written ``null``."""
    parts: list[Column] = []
    last = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > last:
            parts.append(F.lit(template[last:m.start()]))
        parts.append(F.coalesce(F.col(m.group(1)).cast("string"), F.lit("null")))
        last = m.end()
    if last < len(template):
        parts.append(F.lit(template[last:]))
    return F.concat(*parts) if parts else F.lit("")
