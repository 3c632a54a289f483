"""German titles of what a ticket shows: its show, event, seat-map section and tariff.

Titles hang on an owner's version number, not on its id, so the live version is looked up first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.flags import section_status_flags
from marquee.operators.joins import GERMAN, attach_translation, live_versions
from marquee.sources.tables import read_table, read_tables

TABLES = ("app_tickets", "ae_shows", "ae_events", "app_show_seatmap_sections", "app_order_ticket_references",
          "app_order_items", "ae_translations")


def _kind(translations: DataFrame, kind: str) -> DataFrame:
    return translations.where(F.col("kind") == kind)


def _live_sections(sections: DataFrame) -> DataFrame:
    return live_versions(sections).select(F.col("id").alias("showSeatmapSectionId"), "sectionNo")


def translated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticket and order item the German titles of section, show, event and tariff; no other language steps in."""
    t = read_tables(spark, base_dir, TABLES)
    shows = live_versions(t["ae_shows"]).select(F.col("id").alias("showId"), F.col("no").alias("showNo"), "eventId")
    events = t["ae_events"].select(F.col("id").alias("eventId"), F.col("no").alias("eventNo"))
    items = t["app_order_items"].select(F.col("no").alias("orderItemId"), "tariffId")
    rows = (t["app_tickets"].select(F.col("id").alias("ticketId"), "showId", "showSeatmapSectionId")
            .join(t["app_order_ticket_references"].join(items, "orderItemId"), "ticketId", "left")
            .join(_live_sections(t["app_show_seatmap_sections"]), "showSeatmapSectionId", "left")
            .join(shows.join(events, "eventId", "left"), "showId", "left"))
    for kind, number in (("section", "sectionNo"), ("show", "showNo"), ("event", "eventNo"), ("tariff", "tariffId")):
        rows = attach_translation(rows, number, _kind(t["ae_translations"], kind), "no", f"{kind}Title")
    return rows.select("ticketId", "orderItemId", "sectionNo", "sectionTitle", "showNo", "showTitle", "eventNo", "eventTitle",
                       "tariffId", "tariffTitle")


def parking_section_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticket its section's German title and whether it is a sold or an available parking slot of either kind."""
    sections = _live_sections(read_table(spark, base_dir, "app_show_seatmap_sections"))
    titles = _kind(read_table(spark, base_dir, "ae_translations"), "section")
    rows = read_table(spark, base_dir, "app_tickets").join(sections, "showSeatmapSectionId", "left")
    rows = attach_translation(rows, "sectionNo", titles, "no", "sectionTitle")
    flags = section_status_flags("sectionTitle", "currentPlace")
    return rows.select("id", "sectionTitle", "currentPlace", *[flag.alias(name) for name, flag in flags.items()])


def missing_german_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shows, events, sections and tariffs on tickets without a German title, with how many tickets show them.

    Tickets are counted per show, section and tariff before any lookup, so a popular one is a single row there.
    """
    t = read_tables(spark, base_dir, TABLES)
    tickets, count = t["app_tickets"], F.count(F.lit(1)).alias("tickets")
    live = live_versions(t["ae_shows"])
    per_show = tickets.groupBy("showId").agg(count)
    per_section = tickets.where("showSeatmapSectionId IS NOT NULL").groupBy("showSeatmapSectionId").agg(count)
    shows = live.select(F.col("id").alias("showId"), "no").distinct()
    events = (live.select(F.col("id").alias("showId"), "eventId")
              .join(t["ae_events"].select(F.col("id").alias("eventId"), "no"), "eventId").select("showId", "no").distinct())
    sections = _live_sections(t["app_show_seatmap_sections"]).withColumnRenamed("sectionNo", "no").distinct()
    tariffs = (t["app_order_ticket_references"]
               .join(t["app_order_items"].select(F.col("no").alias("orderItemId"), F.col("tariffId").alias("no")), "orderItemId")
               .where("no IS NOT NULL").join(tickets.select(F.col("id").alias("ticketId")), "ticketId", "left_semi")
               .select("ticketId", "no").distinct().groupBy("no").agg(count))
    shown = [("show", per_show.join(shows, "showId")), ("event", per_show.join(events, "showId")),
             ("section", per_section.join(sections, "showSeatmapSectionId")), ("tariff", tariffs)]
    found = None
    for kind, rows in shown:
        own = rows.groupBy("no").agg(F.sum("tickets").alias("tickets")).select(F.lit(kind).alias("kind"), "no", "tickets")
        found = own if found is None else found.unionByName(own)
    german = F.col("locale") == GERMAN
    titles = t["ae_translations"].where("title IS NOT NULL").groupBy("kind", "no").agg(
        F.count_if(german).alias("german"), F.count_if(~german).alias("other_titles"))
    return (found.join(titles, ["kind", "no"], "left").where(F.coalesce("german", F.lit(0)) == 0)
            .select("kind", "no", "tickets", F.coalesce("other_titles", F.lit(0)).alias("other_titles")))


MISSING_GERMAN_TITLES_SQL = """
WITH shown AS (
  SELECT 'show' AS kind, s.no, t.id FROM app_tickets AS t JOIN ae_shows AS s ON s.id = t.showId AND s.stage = 'live'
  UNION SELECT 'event', e.no, t.id FROM app_tickets AS t JOIN ae_shows AS s ON s.id = t.showId AND s.stage = 'live'
        JOIN ae_events AS e ON e.id = s.eventId
  UNION SELECT 'section', x.sectionNo, t.id FROM app_tickets AS t
        JOIN app_show_seatmap_sections AS x ON x.id = t.showSeatmapSectionId AND x.stage = 'live'
  UNION SELECT 'tariff', i.tariffId, r.ticketId FROM app_order_ticket_references AS r
        JOIN app_order_items AS i ON i.no = r.orderItemId
        WHERE i.tariffId IS NOT NULL AND r.ticketId IN (SELECT id FROM app_tickets)
)
SELECT kind, no, count(DISTINCT id) AS tickets,
       (SELECT count(title) FROM ae_translations AS a WHERE a.kind = shown.kind AND a.no = shown.no AND locale <> 'de') AS other_titles
FROM shown
WHERE NOT EXISTS (SELECT 1 FROM ae_translations AS a
                  WHERE a.kind = shown.kind AND a.no = shown.no AND locale = 'de' AND title IS NOT NULL)
GROUP BY kind, no
"""
