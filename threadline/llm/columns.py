"""Names for columns that an operator adds to a table of any columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(rows: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores put in front until no column of `rows` is called so in any letter case."""
    taken = {c.lower() for c in rows.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
