"""ISO-8601 parsing that never fails a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or one space, hh:mm:ss, an optional fraction of up to 6 digits, and an optional
# zone 'Z' or +hh:mm / -hh:mm.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
# Date-time with a mandatory zone offset ('Z' or +hh:mm), as the registry writes it.
ISO_DATETIME_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def parse_iso_instant(text: Column, pattern: str = ISO_DATETIME) -> Column:
    """The UTC instant of an ISO-8601 date-time text; NULL for anything else.

    Text without a zone is read as UTC whatever the session time zone. Impossible dates
    such as February 30th give NULL rather than an error.
    """
    # In text of this form, only a zone has a sign six characters before the end.
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(pattern), F.try_to_timestamp(zoned))


def parse_zoned_instant(text: Column) -> Column:
    """The UTC instant of an ISO-8601 date-time with zone offset; NULL for anything else."""
    return parse_iso_instant(text, ISO_DATETIME_WITH_ZONE)
