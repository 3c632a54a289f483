"""Rule-driven typing and cleaning of workbook feeds, and warehouse-safe names.

Each feed is described by a rule list (column -> kind).  The rules compile to
one projection, so a whole feed is cleaned in a single pass inside codegen.
Columns without a rule pass through unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import parse_local_timestamp
from marquee.functions.numbers import read_double, read_int
from marquee.functions.text import trim_unicode

# Order revenue feed: integer, double and code columns.
REVENUE_INT = ["orderId", "countTickets", "organizerId", "eventId", "eventGroupId", "eventType", "eventTypeGroup"]
REVENUE_DOUBLE = ["systemFee", "advanceBookingFee", "refundingFee", "articleFee", "deliveryFee", "netPrice",
                  "grossPrice", "total", "organizerLongitude", "organizerLatitude", "eventLon", "eventLat"]
REVENUE_TEXT = ["vId", "fId"]
# Order revenue feed: name columns that are lower-cased on load.
REVENUE_LOWER = ["eventName", "eventGroupName", "eventStreet", "eventCity", "eventTypeName", "customerStreet",
                 "customerCity", "organizerName", "organizerCity"]

# Organizer settlement feed.
ORGANIZER_INT = ["vId", "fId", "pVid", "eventId", "eventGroupId", "tickets", "soldTickets"]
ORGANIZER_LOWER = ["adviser", "canvasser", "organizerName", "eventName", "eventGroupName", "eventCity"]
ORGANIZER_TEXT = ["organizerZip", "eventZip"]
ORGANIZER_DOUBLE = ["eventLongitude", "eventLatitude", "totalRevenue", "advanceBookingFee", "refundingFee",
                    "fee1", "fee2", "fee3", "fee4", "fee5", "fee6", "systemFee", "systemFeeReseller", "article",
                    "adding", "discount", "creditVoucher", "deliveryFee", "cancellationFee", "cashOnDelivery"]

# Letters spelled out in warehouse column names (capital umlauts are kept).
NAME_LETTERS = [("ä", "ae"), ("ü", "ue"), ("ö", "oe"), ("ß", "ss")]


def _rule_expr(column: str, kind: str, trim: bool):
    source = trim_unicode(column) if trim else F.col(column)
    if kind == "int":
        return read_int(source)
    if kind == "double":
        return read_double(source)
    if kind == "lower":
        return F.lower(source)
    if kind == "text":
        return source.cast("string")
    if kind == "timestamp":
        return parse_local_timestamp(source)
    raise ValueError(f"unknown rule kind {kind!r} for column {column!r}")


def apply_rules(df: DataFrame, rules: dict[str, str], trim: bool = False) -> DataFrame:
    """Apply ``{column: kind}`` rules in one projection, keeping column order."""
    exprs = []
    for name in df.columns:
        if name in rules:
            exprs.append(_rule_expr(name, rules[name], trim).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def lower_columns(df: DataFrame, columns=REVENUE_LOWER, is_sales: bool = False) -> DataFrame:
    """Lower-case name columns (full Unicode), plus ``adviser`` for sales feeds; nothing is trimmed."""
    targets = list(columns) + (["adviser"] if is_sales else [])
    return df.withColumns({c: F.lower(F.col(c)) for c in targets if c in df.columns})


def trim_columns(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from both ends of every string cell."""
    return df.withColumns({f.name: trim_unicode(f.name) for f in df.schema.fields
                           if f.dataType.simpleString() == "string"})


def tag_owner(df: DataFrame, owner: str) -> DataFrame:
    """Add, or overwrite, a constant ``owner`` column."""
    return df.withColumn("owner", F.lit(owner))


def keep_or_drop(df: DataFrame, column: str = "adviser", keep: bool = False) -> DataFrame:
    """Keep ``column`` as text (sales feeds) or drop it."""
    if keep:
        return df.withColumn(column, F.col(column).cast("string"))
    return df.drop(column)


def clean_revenue(df: DataFrame, owner: str, is_sales: bool = False, convert_date: bool = False) -> DataFrame:
    """Type the order revenue feed, optionally parse Berlin dates, tag the owner, keep adviser for sales."""
    rules = {c: "int" for c in REVENUE_INT}
    rules.update({c: "double" for c in REVENUE_DOUBLE})
    rules.update({c: "text" for c in REVENUE_TEXT})
    if convert_date:
        rules["date"] = "timestamp"
    typed = apply_rules(df, rules)
    return keep_or_drop(tag_owner(typed, owner), "adviser", keep=is_sales)


def clean_organizer(df: DataFrame) -> DataFrame:
    """Trim every cell, read numbers leniently, lower-case names, keep postal codes as text."""
    rules = {c: "int" for c in ORGANIZER_INT}
    rules.update({c: "double" for c in ORGANIZER_DOUBLE})
    rules.update({c: "lower" for c in ORGANIZER_LOWER})
    rules.update({c: "text" for c in ORGANIZER_TEXT})
    return apply_rules(df, rules, trim=True)


def warehouse_name(name: str) -> str:
    """White space to '_', German lower-case letters spelled out."""
    out = re.sub(r"\s", "_", name)
    for letter, spelled in NAME_LETTERS:
        out = out.replace(letter, spelled)
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`warehouse_name`; two equal results are an error."""
    names = [warehouse_name(c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide after normalising: {clashes}")
    return df.toDF(*names)
