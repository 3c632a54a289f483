"""Text clean-up and encoding checks applied across whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import text
from marquee.operators.quality import charset_audit, encoding_profile
from marquee.operators.reshape import collapse_list
from marquee.sources.bodies import json_members, utf8_bodies
from marquee.sources.tables import read_table


def document_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run of digits in each document, with its index among the document's runs."""
    docs = read_table(spark, base_dir, "documents")
    runs = docs.select("doc_id", F.posexplode(text.digit_runs("text")).alias("pos", "_run"))
    return runs.select("doc_id", F.col("pos").cast("int"), F.col("_run").cast("double").alias("number"))


EXTRACT_NUMBERS_SQL = """
SELECT doc_id, CAST(pos AS INTEGER) AS pos, CAST(run AS DOUBLE) AS number
FROM (SELECT doc_id, unnest(runs) AS run, unnest(range(len(runs))) AS pos
      FROM (SELECT doc_id, regexp_extract_all(text, '[0-9]+') AS runs FROM documents WHERE text IS NOT NULL))
"""


def document_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: runs of letters and runs of non-blank characters."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", text.count_words("text").alias("words"),
                       text.count_pseudo_words("text").alias("pseudo_words"))


_WHITE_SPACE = ("\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
                "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}")
# Letters and letter numbers: the Alphabetic property without its combining marks, which these texts lack.
COUNT_WORDS_SQL = f"""
SELECT doc_id, CAST(len(regexp_extract_all(text, '[\\p{{L}}\\p{{Nl}}]+')) AS INTEGER) AS words,
       CAST(len(regexp_extract_all(text, '[^{_WHITE_SPACE}]+')) AS INTEGER) AS pseudo_words
FROM documents
"""


def conversation_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per conversation: roles in turn order joined with '|' (missing roles as NA), and the turn count.

    Rows without a turn number go last; equal turns are ordered by role, missing roles last.
    """
    conv = read_table(spark, base_dir, "conversations")
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col("turn").isNull().alias("_nullTurn"), "turn", F.col("role").isNull().alias("_nullRole"), "role")))
    out = conv.groupBy("conv_id").agg(ordered.alias("_turns"), F.count(F.lit(1)).alias("turns"))
    return out.select("conv_id", collapse_list(F.col("_turns.role"), "|", "NA").alias("roles"), "turns")


COLLAPSE_LISTS_SQL = """
SELECT conv_id, string_agg(COALESCE(role, 'NA'), '|' ORDER BY turn NULLS LAST, role NULLS LAST) AS roles, count(*) AS turns
FROM conversations GROUP BY conv_id
"""


def ascii_last_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact last names spelled in ASCII (German letters spelled out, other non-ASCII names NULL)."""
    contacts = read_table(spark, base_dir, "co_contacts")
    return contacts.select("id", "lastName", text.transliterate_ascii("lastName").alias("lastName_ascii"))


TRANSLITERATE_ASCII_SQL = """
SELECT id, lastName,
       CASE WHEN NOT regexp_matches(t, '[^\\x00-\\x7F]') THEN t END AS lastName_ascii
FROM (SELECT id, lastName, replace(replace(replace(replace(replace(replace(replace(lastName,
      'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'Ä', 'Ae'), 'Ö', 'Oe'), 'Ü', 'Ue') AS t FROM co_contacts)
"""


def protected_first_blank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with their first space replaced by a no-break space."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", text.protect_first_blank("text").alias("text_out"))


PROTECT_FIRST_BLANK_SQL = """
SELECT doc_id, CASE WHEN strpos(text, ' ') = 0 THEN text
                    ELSE substr(text, 1, strpos(text, ' ') - 1) || chr(160) || substr(text, strpos(text, ' ') + 1) END
       AS text_out
FROM documents
"""


def scrub_invalid_text(df: DataFrame) -> DataFrame:
    """Every string cell that is not valid UTF-8 becomes NULL; other columns are kept."""
    return df.withColumns({f.name: text.valid_utf8_or_null(f.name) for f in df.schema.fields
                           if f.dataType.simpleString() == "string"})


def scrubbed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with every text cell that is not valid UTF-8 set to NULL."""
    return scrub_invalid_text(read_table(spark, base_dir, "documents"))


SCRUB_INVALID_TEXT_SQL = "SELECT * FROM documents"


def last_name_encoding_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoding profile of contact last names."""
    return encoding_profile(read_table(spark, base_dir, "co_contacts"), "lastName")


ENCODING_PROFILE_SQL = """
SELECT class, count(*) AS rows, CAST(COALESCE(sum(strlen(lastName)), 0) AS BIGINT) AS bytes,
       CAST(COALESCE(sum(length(lastName)), 0) AS BIGINT) AS chars, lower(hex(min(lastName))) AS sample_hex
FROM (SELECT lastName, CASE WHEN lastName IS NULL THEN 'null'
                            WHEN regexp_matches(lastName, '[^\\x00-\\x7F]') THEN 'utf8' ELSE 'ascii' END AS class
      FROM co_contacts)
GROUP BY class
"""


def last_name_charsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many contact last names each target character set can hold."""
    return charset_audit(read_table(spark, base_dir, "co_contacts"), "lastName")


CHARSET_AUDIT_SQL = """
SELECT charset, rows, total FROM (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE NOT regexp_matches(lastName, '[^\\x00-\\x7F]')) AS ascii,
         count(*) FILTER (WHERE NOT regexp_matches(lastName, '[^\\x00-\\x{FF}]')) AS latin1,
         count(*) AS utf8
  FROM co_contacts WHERE lastName IS NOT NULL)
UNPIVOT (rows FOR charset IN (ascii AS 'US-ASCII', latin1 AS 'ISO-8859-1', utf8 AS 'UTF-8'))
"""


def event_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """The integer member ``k`` of each event's JSON properties."""
    events = read_table(spark, base_dir, "events")
    return json_members(events, "props", {"k": "bigint"}).select("event_id", "k", "valid")


SOURCE_JSON_BODIES_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k,
       COALESCE(json_valid(props) AND json_type(props) = 'OBJECT', false) AS valid
FROM events
"""


def page_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored web pages decoded as UTF-8 text, with their length in code points."""
    pages = read_table(spark, base_dir, "pages")
    return utf8_bodies(pages, "html").select("page_id", F.col("html").alias("body"),
                                              F.char_length("html").alias("n_chars"))


SOURCE_TEXT_BODIES_SQL = "SELECT page_id, html AS body, CAST(length(html) AS INTEGER) AS n_chars FROM pages"
