"""Column expressions over text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but the space, tab, line feed, vertical tab, form feed and carriage return.
BREAKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS, -1), "")


def joined(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on.

    Doubling the step turns hashes of words into hashes of 2, 4, 8 ... words.
    The last ``step`` results have no partner and are for the caller to cut off.
    ``hashes`` must be a stored column, since it is read twice.
    """
    rest = F.slice(hashes, step + 1, F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(hashes, rest, lambda a, b: F.xxhash64(a, b))
