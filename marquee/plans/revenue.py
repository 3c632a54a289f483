"""Revenue workbook feeds: typing, cleaning, loading and reports.

Both feeds arrive with every cell as text.  Cleaning is one projection built
from the rule lists in :mod:`marquee.operators.schema`; loads append to a
warehouse table created on first use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import local_day, parse_local_timestamp, readable_local_timestamp
from marquee.functions.numbers import read_double, read_int
from marquee.operators import grouping, reshape, schema
from marquee.operators.quality import failing_columns
from marquee.session import run_dir, run_suffix
from marquee.sinks.tables import CREATE_IF_NEEDED, WRITE_APPEND, load_table, publish_staged
from marquee.sources.tables import read_table, organizer_text_columns, revenue_text_columns

OWNER = "main"
NUMERIC = [c for c in revenue_text_columns() if c in schema.REVENUE_INT or c in schema.REVENUE_DOUBLE]


def _raw(spark, base_dir):
    return read_table(spark, base_dir, "revenue_raw")


def _organizer_raw(spark, base_dir):
    return read_table(spark, base_dir, "organizer_revenue_raw")


def revenue_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 19 numeric revenue columns read leniently (ints truncated, junk NULL)."""
    typed = schema.apply_rules(_raw(spark, base_dir), {c: ("int" if c in schema.REVENUE_INT else "double")
                                                       for c in NUMERIC})
    return typed.select("workbook", "rowNo", *NUMERIC)


def revenue_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue dates read as Europe/Berlin wall time."""
    return _raw(spark, base_dir).select("workbook", "rowNo", "date", parse_local_timestamp("date").alias("at"))


def clean_revenue_feed(raw: DataFrame, owner: str = OWNER, is_sales: bool = True, convert_date: bool = True) -> DataFrame:
    """A feed typed and tagged with its owner; adviser only for sales feeds, dates converted if wanted."""
    return schema.clean_revenue(raw, owner, is_sales=is_sales, convert_date=convert_date)


def clean_revenue_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order revenue feed typed (sales feed, Berlin dates, owner 'main')."""
    return clean_revenue_feed(_raw(spark, base_dir))


def lowered_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order revenue feed with name columns and adviser lower-cased, nothing else changed."""
    return schema.lower_columns(_raw(spark, base_dir), is_sales=True)


def revenue_without_adviser(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order revenue feed as a non-sales feed: every column but adviser."""
    return schema.keep_or_drop(_raw(spark, base_dir), "adviser", keep=False)


def first_revenue_row_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first row (by workbook, then sheet row) for each orderId exactly as stored."""
    return grouping.keep_first(_raw(spark, base_dir), ["orderId"], ["workbook", "rowNo"])


def stacked_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both revenue feeds stacked by column name; columns a feed lacks are NULL."""
    return reshape.stack_by_name(_raw(spark, base_dir), _organizer_raw(spark, base_dir))


def trimmed_organizer_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The organizer feed with every text cell stripped of Unicode white space."""
    return schema.trim_columns(_organizer_raw(spark, base_dir))


def clean_organizer_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The organizer feed trimmed, typed and with names lower-cased."""
    return schema.clean_organizer(_organizer_raw(spark, base_dir))


def ingest_frame(raw: DataFrame, owner: str = OWNER, is_sales: bool = True, convert_date: bool = True) -> DataFrame:
    """Revenue rows as loaded: typed, Berlin dates, owner tag, names and adviser lower-cased."""
    return schema.lower_columns(clean_revenue_feed(raw, owner, is_sales, convert_date), is_sales=is_sales)


def ingest_revenue(raw: DataFrame, table: str, location: str | None = None, owner: str = OWNER, is_sales: bool = True,
                   convert_date: bool = True, create: str = CREATE_IF_NEEDED, write: str = WRITE_APPEND) -> DataFrame:
    """Load any owner's cleaned rows into ``table`` under the given dispositions; returns the table."""
    return load_table(ingest_frame(raw, owner, is_sales, convert_date), table, create, write, location)


def ingest_revenue_workbooks(spark: SparkSession, folder: str, table: str, location: str | None = None, **feed) -> DataFrame:
    """Read a folder of revenue workbooks (every cell as text) and load them; ``feed`` as for :func:`ingest_revenue`."""
    from marquee.sources.workbooks import read_workbooks
    return ingest_revenue(read_workbooks(spark, folder, revenue_text_columns()), table, location, **feed)


def ingest_organizer_workbooks(spark: SparkSession, folder: str, table: str, location: str | None = None,
                               create: str = CREATE_IF_NEEDED, write: str = WRITE_APPEND) -> DataFrame:
    """Read a folder of organizer settlement workbooks (every cell as text) and load them cleaned."""
    from marquee.sources.workbooks import read_workbooks
    cleaned = schema.clean_organizer(read_workbooks(spark, folder, organizer_text_columns()))
    return load_table(cleaned, table, create, write, location)


def partner_revenue_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load a partner's feed into a new table: no sales columns, dates as delivered."""
    table = f"partner_revenue_{run_suffix()}"
    return ingest_revenue(read_table(spark, base_dir, "partner_revenue_raw"), table, run_dir(spark, table),
                          owner="partner", is_sales=False, convert_date=False)


def revenue_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the revenue feed into a new revenue table; returns the appended rows."""
    table = f"revenue_{run_suffix()}"
    return ingest_revenue(_raw(spark, base_dir), table, run_dir(spark, table))


def organizer_revenue_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the organizer settlement feed into a new table; returns the appended rows."""
    table = f"organizer_revenue_{run_suffix()}"
    cleaned = schema.clean_organizer(_organizer_raw(spark, base_dir))
    return load_table(cleaned, table, CREATE_IF_NEEDED, WRITE_APPEND, run_dir(spark, table))


def _positions(df: DataFrame) -> DataFrame:
    """One row per sheet position: rows equal in (workbook, rowNo) are re-deliveries of one row."""
    return df.dropDuplicates(["workbook", "rowNo"])


def revenue_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned event id: rows, distinct orders, tickets, total and net (re-deliveries once)."""
    cleaned = clean_revenue_feed(_positions(_raw(spark, base_dir)))
    return cleaned.groupBy("eventId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("orderId").alias("orders"),
        F.sum("countTickets").cast("long").alias("tickets"),
        F.sum("total").alias("total"),
        F.sum("netPrice").alias("net"),
    )


def revenue_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local (Europe/Berlin) order day: rows, orders, tickets and total; unreadable dates form a NULL day.

    Rows equal in workbook and sheet row count once.
    """
    raw = _positions(_raw(spark, base_dir)).withColumn("day", local_day("date"))
    cleaned = clean_revenue_feed(raw)
    return cleaned.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("orderId").alias("orders"),
        F.sum("countTickets").cast("long").alias("tickets"),
        F.sum("total").alias("total"),
    )


def organizer_settlement_by_adviser(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned adviser: distinct events, sold tickets and revenue (re-deliveries once)."""
    cleaned = schema.clean_organizer(_positions(_organizer_raw(spark, base_dir)))
    return cleaned.groupBy("adviser").agg(
        F.count_distinct("eventId").alias("events"),
        F.sum("soldTickets").cast("long").alias("sold"),
        F.sum("totalRevenue").alias("revenue"),
    )


def revenue_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders found at two or more sheet positions, with how many different totals they carry."""
    cleaned = clean_revenue_feed(_raw(spark, base_dir)).where(F.col("orderId").isNotNull())
    out = cleaned.groupBy("orderId").agg(
        F.count_distinct("workbook", "rowNo").alias("positions"),
        F.count_distinct("total").alias("totals"),
        F.min("workbook").alias("first_workbook"),
        F.max("workbook").alias("last_workbook"),
    )
    return out.where(F.col("positions") >= 2)


def settlement_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event the tickets and revenue of order rows against the organizer's settlement (re-deliveries once).

    Each feed is summed per event before the two meet, so rows of one never multiply those of the other.
    """
    orders = clean_revenue_feed(_positions(_raw(spark, base_dir))).where("eventId IS NOT NULL").groupBy("eventId").agg(
        F.count("*").alias("order_rows"), F.sum("countTickets").alias("order_tickets"), F.sum("total").alias("order_total"))
    settled = schema.clean_organizer(_positions(_organizer_raw(spark, base_dir))).where("eventId IS NOT NULL").groupBy("eventId").agg(
        F.count("*").alias("settlement_rows"), F.sum("soldTickets").alias("settled_tickets"), F.sum("totalRevenue").alias("settled_revenue"))
    return orders.join(settled, "eventId", "full").select(
        "eventId", *(F.coalesce(rows, F.lit(0)).alias(rows) for rows in ("order_rows", "settlement_rows")), "order_tickets", "settled_tickets",
        (F.col("settled_tickets") - F.col("order_tickets")).alias("tickets_diff"), "order_total", "settled_revenue",
        F.round(F.col("settled_revenue") - F.col("order_total"), 2).alias("revenue_diff"))


def revenue_by_owner_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owner, local order day and event, over both owners' feeds: rows, orders, tickets and total (re-deliveries once)."""
    feeds = []
    for owner, name in ((OWNER, "revenue_raw"), ("partner", "partner_revenue_raw")):
        raw = _positions(read_table(spark, base_dir, name)).withColumn("order_day", local_day("date"))
        feeds.append(clean_revenue_feed(raw, owner))
    return feeds[0].unionByName(feeds[1]).groupBy("owner", "order_day", "eventId").agg(
        F.count("*").alias("rows"), F.count_distinct("orderId").alias("orders"), F.sum("countTickets").alias("tickets"), F.sum("total").alias("total"))


def current_orders(rows: DataFrame) -> DataFrame:
    """Loaded revenue rows without those that a later workbook row corrects; rows without an orderId all stay."""
    latest = F.max(F.struct("workbook", "rowNo", *(c for c in rows.columns if c not in ("workbook", "rowNo", "orderId")))).alias("row")
    known = rows.where("orderId IS NOT NULL").groupBy("orderId").agg(latest)
    return rows.where("orderId IS NULL").unionByName(known.select(*(F.col(c if c == "orderId" else f"row.{c}").alias(c) for c in rows.columns)))


def revenue_current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the revenue table with every order's latest workbook row only; returns the published table."""
    name = f"current_revenue_{run_suffix()}"
    return publish_staged(current_orders(ingest_frame(_positions(_raw(spark, base_dir)))), name, run_dir(spark, name))


def quarantine_checks(raw: DataFrame) -> F.Column:
    """Sorted names of the numeric and date cells that are present but unreadable."""
    cleaned = {c: (read_int(c) if c in schema.REVENUE_INT else read_double(c)) for c in NUMERIC}
    cleaned["date"] = F.when(readable_local_timestamp("date"), parse_local_timestamp("date"))
    return failing_columns(raw, cleaned)


def split_quarantine(raw: DataFrame, revenue_table: str, quarantine_table: str,
                     location: str | None = None) -> DataFrame:
    """Write failing rows unchanged to the quarantine table, load the others; return this load's failures.

    The feed is checked once and stored by outcome, so each table's load reads its own rows only.
    """
    bad = quarantine_checks(raw)
    checked = run_dir(raw.sparkSession, "checked-revenue")
    raw.withColumn("bad_columns", bad).withColumn("passed", F.size("bad_columns") == 0).write.partitionBy("passed").parquet(checked)
    rows = raw.sparkSession.read.schema(f"{raw.schema.toDDL()}, bad_columns array<string>, passed boolean").parquet(checked)
    failing, passing = rows.where("NOT passed"), rows.where("passed").select(*raw.columns)

    def place(table: str) -> str | None:
        return f"{location.rstrip('/')}/{table}" if location else None

    load_table(failing.select(*raw.columns), quarantine_table, CREATE_IF_NEEDED, WRITE_APPEND, place(quarantine_table))
    load_table(ingest_frame(passing), revenue_table, CREATE_IF_NEEDED, WRITE_APPEND, place(revenue_table))
    return _positions(failing).select("workbook", "rowNo", "bad_columns")


def revenue_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the revenue feed: unreadable rows to a quarantine table, the rest loaded; returns the failures."""
    suffix = run_suffix()
    return split_quarantine(_raw(spark, base_dir), f"revenue_{suffix}", f"revenue_quarantine_{suffix}",
                            run_dir(spark, f"revenue-load-{suffix}"))


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results.  The lenient readers are spelled out as SQL expressions.

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_double(c: str, blanks: str = "[ \t]") -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{blanks}*{_NUM}{blanks}*') "
            f"THEN TRY_CAST(trim({c}, ' \t') AS DOUBLE) END")


def _sql_int(c: str) -> str:
    d = _sql_double(c)
    return f"CASE WHEN ({d}) > -2147483649 AND ({d}) < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END"


def _sql_berlin(c: str) -> str:
    dashed = f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') " \
             f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    slashed = (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
               f"THEN try_strptime({c}, '%Y/%m/%d %H:%M:%S') "
               f"WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
               f"THEN try_strptime({c}, '%Y/%m/%d %H:%M') END")
    serial = (f"CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]*)?|\\.[0-9]+') AND TRY_CAST({c} AS DOUBLE) < 2958466 "
              f"THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(round(TRY_CAST({c} AS DOUBLE) * 86400000000) AS BIGINT)) END")
    wall = f"COALESCE({dashed}, {slashed}, {serial})"
    instant = f"timezone('Europe/Berlin', {wall})"
    # An ambiguous autumn wall time takes the earlier instant: step back an hour when that shows the same time.
    return (f"CASE WHEN timezone('Europe/Berlin', {instant} - INTERVAL 1 HOUR) = {wall} "
            f"THEN {instant} - INTERVAL 1 HOUR ELSE {instant} END")


def _revenue_select(lower: bool, cols=None, date: bool = True) -> str:
    out = []
    for c in (cols or ["workbook", "rowNo"] + revenue_text_columns()):
        if c in schema.REVENUE_INT:
            out.append(f"{_sql_int(c)} AS {c}")
        elif c in schema.REVENUE_DOUBLE:
            out.append(f"{_sql_double(c)} AS {c}")
        elif c == "date" and date:
            out.append(f"{_sql_berlin(c)} AS date")
        elif lower and (c in schema.REVENUE_LOWER or c == "adviser"):
            out.append(f"lower({c}) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


LENIENT_CAST_SQL = f"SELECT {_revenue_select(False, ['workbook', 'rowNo'] + NUMERIC)} FROM revenue_raw"
PARSE_LOCAL_TIMESTAMP_SQL = f"SELECT workbook, rowNo, date, {_sql_berlin('date')} AS at FROM revenue_raw"
CLEAN_REVENUE_SCHEMA_SQL = f"SELECT {_revenue_select(False)}, 'main' AS owner FROM revenue_raw"
REVENUE_INGEST_SQL = f"SELECT {_revenue_select(True)}, 'main' AS owner FROM revenue_raw"
LOWER_COLUMNS_SQL = "SELECT " + ", ".join(
    f"lower({c}) AS {c}" if (c in schema.REVENUE_LOWER or c == "adviser") else c
    for c in ["workbook", "rowNo"] + revenue_text_columns()) + " FROM revenue_raw"
KEEP_OR_DROP_COLUMN_SQL = "SELECT * EXCLUDE (adviser) FROM revenue_raw"
DEDUP_KEEP_FIRST_SQL = """
SELECT * FROM revenue_raw
QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY workbook, rowNo) = 1
"""
UNION_BY_NAME_SQL = "SELECT * FROM revenue_raw UNION ALL BY NAME SELECT * FROM organizer_revenue_raw"

_WS = ("[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _sql_trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _organizer_select() -> str:
    from marquee.sources.tables import organizer_text_columns
    out = ["workbook", "rowNo"]
    for c in organizer_text_columns():
        t = _sql_trim(c)
        if c in schema.ORGANIZER_INT:
            out.append(f"{_sql_int(t)} AS {c}")
        elif c in schema.ORGANIZER_DOUBLE:
            out.append(f"{_sql_double(t)} AS {c}")
        elif c in schema.ORGANIZER_LOWER:
            out.append(f"lower({t}) AS {c}")
        else:
            out.append(f"{t} AS {c}")
    return ", ".join(out)


def _trim_all_select() -> str:
    from marquee.sources.tables import organizer_text_columns
    return ", ".join([_sql_trim("workbook") + " AS workbook", "rowNo"] +
                     [f"{_sql_trim(c)} AS {c}" for c in organizer_text_columns()])


TRIM_COLUMNS_SQL = f"SELECT {_trim_all_select()} FROM organizer_revenue_raw"
CLEAN_ORGANIZER_SCHEMA_SQL = f"SELECT {_organizer_select()} FROM organizer_revenue_raw"
ORGANIZER_REVENUE_INGEST_SQL = CLEAN_ORGANIZER_SCHEMA_SQL

REVENUE_BY_EVENT_SQL = f"""
WITH c AS (SELECT {_revenue_select(False)} FROM (SELECT DISTINCT ON (workbook, rowNo) * FROM revenue_raw))
SELECT eventId, count(*) AS rows, count(DISTINCT orderId) AS orders, CAST(sum(countTickets) AS BIGINT) AS tickets,
       sum(total) AS total, sum(netPrice) AS net
FROM c GROUP BY eventId
"""
REVENUE_BY_DAY_SQL = f"""
WITH c AS (SELECT {_revenue_select(False)} FROM (SELECT DISTINCT ON (workbook, rowNo) * FROM revenue_raw))
SELECT CAST(timezone('Europe/Berlin', date) AS DATE) AS day, count(*) AS rows, count(DISTINCT orderId) AS orders,
       CAST(sum(countTickets) AS BIGINT) AS tickets, sum(total) AS total
FROM c GROUP BY 1
"""
ORGANIZER_SETTLEMENT_BY_ADVISER_SQL = f"""
WITH c AS (SELECT {_organizer_select()} FROM (SELECT DISTINCT ON (workbook, rowNo) * FROM organizer_revenue_raw))
SELECT adviser, count(DISTINCT eventId) AS events, CAST(sum(soldTickets) AS BIGINT) AS sold,
       sum(totalRevenue) AS revenue
FROM c GROUP BY adviser
"""
REVENUE_CORRECTIONS_SQL = f"""
WITH c AS (SELECT {_revenue_select(False)} FROM revenue_raw)
SELECT orderId, count(DISTINCT (workbook, rowNo)) AS positions, count(DISTINCT total) AS totals,
       min(workbook) AS first_workbook, max(workbook) AS last_workbook
FROM c WHERE orderId IS NOT NULL GROUP BY orderId HAVING count(DISTINCT (workbook, rowNo)) >= 2
"""


def _quarantine_sql() -> str:
    checks = []
    for c in sorted(NUMERIC + ["date"]):
        if c == "date":
            clean = _sql_berlin(c)
        elif c in schema.REVENUE_INT:
            clean = _sql_int(c)
        else:
            clean = _sql_double(c)
        checks.append(f"CASE WHEN {c} IS NOT NULL AND ({clean}) IS NULL THEN '{c}' END")
    return f"""
WITH r AS (SELECT DISTINCT ON (workbook, rowNo) * FROM revenue_raw),
b AS (SELECT workbook, rowNo, list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL) AS bad_columns FROM r)
SELECT workbook, rowNo, bad_columns FROM b WHERE len(bad_columns) > 0
"""


REVENUE_QUARANTINE_SQL = _quarantine_sql()
SETTLEMENT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT eventId, count(*) AS order_rows, CAST(sum(countTickets) AS BIGINT) AS order_tickets, sum(total) AS order_total
           FROM (SELECT {_revenue_select(False)} FROM (SELECT DISTINCT ON (workbook, rowNo) * FROM revenue_raw))
           WHERE eventId IS NOT NULL GROUP BY eventId),
s AS (SELECT eventId, count(*) AS settlement_rows, CAST(sum(soldTickets) AS BIGINT) AS settled_tickets, sum(totalRevenue) AS settled_revenue
      FROM (SELECT {_organizer_select()} FROM (SELECT DISTINCT ON (workbook, rowNo) * FROM organizer_revenue_raw))
      WHERE eventId IS NOT NULL GROUP BY eventId)
SELECT eventId, COALESCE(order_rows, 0) AS order_rows, COALESCE(settlement_rows, 0) AS settlement_rows, order_tickets, settled_tickets,
       settled_tickets - order_tickets AS tickets_diff, order_total, settled_revenue, round(settled_revenue - order_total, 2) AS revenue_diff
FROM o FULL JOIN s USING (eventId)
"""
REVENUE_BY_OWNER_DAY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{owner}' AS owner, CAST(timezone('Europe/Berlin', date) AS DATE) AS order_day, eventId, count(*) AS rows,
       count(DISTINCT orderId) AS orders, CAST(sum(countTickets) AS BIGINT) AS tickets, sum(total) AS total
FROM (SELECT {_revenue_select(False)} FROM (SELECT DISTINCT ON (workbook, rowNo) * FROM {name})) GROUP BY ALL"""
    for owner, name in (("main", "revenue_raw"), ("partner", "partner_revenue_raw")))
REVENUE_CURRENT_ORDERS_SQL = f"""
SELECT * FROM (SELECT {_revenue_select(True)}, 'main' AS owner FROM (SELECT DISTINCT ON (workbook, rowNo) * FROM revenue_raw))
QUALIFY orderId IS NULL OR row_number() OVER (PARTITION BY orderId ORDER BY workbook DESC, rowNo DESC) = 1
"""
