"""0/1 flags derived from ticket status and section titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUSES = ("assigned", "shipped", "canceled", "available")
SOLD_STATUSES = ("assigned", "shipped")

# Seat-map section titles (German) that carry parking flags, and the flag
# name suffixes for sold and available tickets.
PARKING_SECTIONS = ("VIP Parkplatz", "vor Ort zugewiesener Parkplatz")
SOLD_SUFFIX = "verkauft"
AVAILABLE_SUFFIX = "verfügbar"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present_flag(c) -> Column:
    """1 when the value is present, else 0; never NULL."""
    return _col(c).isNotNull().cast("int")


def in_flag(c, values) -> Column:
    """1 when the value equals one of ``values`` exactly, else 0 (NULL gives 0)."""
    return F.when(_col(c).isin(list(values)), 1).otherwise(0)


def status_flags(status="currentPlace", include=("ticketsTotal",) + STATUSES) -> dict[str, Column]:
    """Sales flags from a ticket status; compare exactly (case and blanks matter)."""
    flags = {"ticketsTotal": in_flag(status, SOLD_STATUSES)}
    flags.update({s: in_flag(status, [s]) for s in STATUSES})
    return {name: flags[name] for name in include}


def section_status_flags(title="sectionTitle", status="currentPlace",
                         sections=PARKING_SECTIONS) -> dict[str, Column]:
    """Per parking section: sold (assigned or shipped) and available flags."""
    out = {}
    for section in sections:
        in_section = _col(title) == F.lit(section)
        out[f"{section} {SOLD_SUFFIX}"] = F.when(in_section & _col(status).isin(*SOLD_STATUSES), 1).otherwise(0)
        out[f"{section} {AVAILABLE_SUFFIX}"] = F.when(in_section & (_col(status) == "available"), 1).otherwise(0)
    return out


def with_status_flags(df: DataFrame, status="currentPlace") -> DataFrame:
    """Add the sales flags of :func:`status_flags` as columns."""
    return df.withColumns(status_flags(status))
