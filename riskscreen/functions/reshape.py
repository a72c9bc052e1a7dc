"""Helpers for unpivoting a wide row into multiple report rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per record. Values are columns or literals.

    Reports aggregate into wide rows first and unpivot afterwards, which includes empty cells without a
    join and avoids exploding the large input.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))
