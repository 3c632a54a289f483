"""Personal data in texts, found with SQL functions alone.

Patterns propose spans, checks on their digits confirm or drop them, and words just before a span raise its
score.  Patterns are written so that no text makes them slow: repeats never give back what they took, and a
match can only begin where a run of its characters begins.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """12 to 19 digits whose weighted sum ends in 0."""
    doubled = F.transform(F.split(F.reverse(_digits(found)), ""), lambda d, k: d.cast("int") * (1 + k % 2))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.length(_digits(found)).between(12, 19) & (total % 10 == 0)


def _mod97(found: Column) -> Column:
    """The account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(
        c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def _address_parts(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    score: float                                  # without a context word; one adds 0.4
    context: str                                  # words that make the kind likelier when they stand before it
    check: Callable[[Column], Column] | None = None


BASE = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server", _address_parts),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9]){11,}+", 0.7, "card|visa|credit|karte|carte|tarjeta", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "tel|phone|call|mobile|fax|telefon",
         lambda found: F.length(_digits(found)).between(9, 15)),
)
#: Kinds beyond the base ones; the last two need a context word to reach the threshold.
FURTHER = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.8,
         "iban|account|konto|compte|cuenta", _mod97),
    Kind("national_phone", r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", 0.3,
         "tel|phone|call|mobile|fax|telefon"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social"),
)
THRESHOLD, CONTEXT_CHARACTERS = 0.5, 40


def _score(kind: Kind, before: Column, found: Column) -> Column:
    """The score of a match by what stands before it; 0 if its check fails."""
    near = F.lower(before).rlike(rf"\b(?:{kind.context})")
    score = F.lit(kind.score) + F.when(near, F.least(F.lit(0.4), F.lit(round(1 - kind.score, 2)))).otherwise(0.0)
    return F.when(kind.check(found), score).otherwise(0.0) if kind.check else score


def _last(text: Column) -> Column:
    return F.right(text, F.lit(CONTEXT_CHARACTERS))


def _matches(text: Column, kind: Kind, make: Callable[[Column, Column, Column], Column]) -> Column:
    """What ``make`` gives for each match, from the gap before it, the match and its score.

    The gap after the last match comes with a missing match.  The context of a match reaches back over earlier
    ones, so a word before a list counts for all entries near it.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    parts = F.zip_with(F.split(text, kind.pattern, -1), found, lambda gap, hit: F.struct(
        gap.alias("gap"), hit.alias("hit"), _last(F.concat(gap, hit)).alias("last")))

    def scored(parts: Column) -> Column:
        def one(part: Column, k: Column) -> Column:
            # no match is empty, so as many earlier ones as there are characters of context are enough
            earlier = F.slice(parts, F.greatest(k + 1 - CONTEXT_CHARACTERS, F.lit(1)), F.least(k, F.lit(CONTEXT_CHARACTERS)))
            before = F.when(F.length(part["gap"]) >= CONTEXT_CHARACTERS, part["gap"]).otherwise(
                F.concat(F.array_join(earlier["last"], ""), part["gap"]))
            return make(part["gap"], part["hit"], _score(kind, _last(before), part["hit"]))
        return F.transform(parts, one)

    return F.transform(F.array(parts), scored)[0]  # the outer list names the parts, so that they are found once


#: Matches whose positions are added up together.
BLOCK = 128
SPANS = "array<struct<start:int,number:int,end:int,kind:string,score:double>>"


def _walked(parts: Column, kind: Kind, number: int) -> Column:
    """Where a block of matches ends, and the spans of those that reach the threshold, counted from its start."""
    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), (start + part["length"]).alias("end"),
                        F.lit(kind.name).alias("kind"), part["score"].alias("score"))
        return F.struct((start + part["length"]).alias("at"), F.when(part["score"] >= THRESHOLD, F.concat(
            seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add)


def _moved(block: Column) -> Column:
    """The spans of a block, counted from the start of the text."""
    return F.transform(block["spans"], lambda own: F.struct(
        (own["start"] + block["from"]).alias("start"), own["number"].alias("number"), (own["end"] + block["from"]).alias("end"),
        own["kind"].alias("kind"), own["score"].alias("score")))


def _spans(text: Column, kind: Kind, number: int) -> Column:
    """start, number of the kind, end, kind and score of each match that reaches the threshold.

    Splitting a text by a pattern gives what stands between its matches, so lengths add up to positions.  They are
    added up in blocks, and then over the blocks: each step copies the list so far, which must stay short.
    """
    parts = _matches(text, kind, lambda gap, hit, score: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("length"), score.alias("score")))

    def placed(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda k: _walked(F.slice(found, k, BLOCK), kind, number))
        return F.aggregate(
            blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<from:int,spans:{SPANS}>>").alias("blocks")),
            lambda seen, block: F.struct((seen["at"] + block["at"]).alias("at"), F.concat(seen["blocks"], F.array(F.struct(
                seen["at"].alias("from"), block["spans"].alias("spans")))).alias("blocks")),
            lambda seen: F.flatten(F.transform(seen["blocks"], _moved)))

    # the outer list names the matches, so that they are found once
    found = F.transform(F.array(F.filter(parts, lambda part: part["length"].isNotNull())), placed)[0]
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast(SPANS))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and two sorted lists of spans for each row: ``base`` and ``further``.

    documents: ``doc_id`` and ``text``; other columns are ignored.  Positions count code points from 0, the end
    is exclusive.  Base kinds are searched each on its own and may overlap; further ones are reported where
    no base span lies.  Empty and missing texts have no spans.  Nothing is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", text.alias("text"))
    found = found.select("doc_id", *(
        _spans(F.col("text"), kind, number).alias(kind.name) for number, kind in enumerate(BASE + FURTHER)))
    found = found.select("doc_id", F.array_sort(F.concat(*(kind.name for kind in BASE))).alias("base"),
                         F.concat(*(kind.name for kind in FURTHER)).alias("others"))
    free = F.filter("others", lambda own: ~F.exists("base", lambda b: (b["start"] < own["end"]) & (own["start"] < b["end"])))
    return found.select("doc_id", "base", F.array_sort(free).alias("further"))


def count_kind(spans: str, kind: Kind) -> Column:
    return F.size(F.filter(spans, lambda own: own["kind"] == kind.name)).cast("bigint")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda own: F.concat_ws(":", own["kind"], own["start"], own["end"])), ",")


def _replaced(text: Column, kind: Kind) -> Column:
    parts = _matches(text, kind, lambda gap, hit, score: F.when(hit.isNull(), gap).otherwise(F.concat(
        gap, F.when(score >= THRESHOLD, F.lit(f"[{kind.name.upper()}]")).otherwise(hit))))
    return F.when(text.rlike(kind.pattern), F.array_join(parts, "")).otherwise(text)


def redact(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data replaced by its kind in brackets; a missing text stays missing.

    Kinds are replaced one after the other, the longest spellings first; ``n_chars``, if there, is counted anew.
    """
    kinds = {kind.name: kind for kind in BASE + FURTHER}
    held = "text that is redacted"  # one column per step, so that a step's result is computed once
    found = documents.withColumn(held, F.col("text"))
    for name in ("email", "iban", "phone", "card", "ip", "national_phone", "social_security"):
        found = found.withColumn(held, _replaced(F.col(held), kinds[name]))
    changed = {"text": F.col(held)}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col(held) != F.col("text"), F.length(held)).otherwise(F.col("n_chars")).cast(
            documents.schema["n_chars"].dataType)
    return found.withColumns(changed).drop(held)
