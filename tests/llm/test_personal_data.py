"""Spans against the same patterns searched by Python.  All data is made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from marquee.llm.personal_data import find_personal_data, redact, written

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    spans = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", match[0])
            if (kind == "ip" and max(map(int, match[0].split("."))) > 255
                    or kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            spans.append((match.start(), number, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(span for *_, span in sorted(spans))


SAMPLES = [None, "", "no data", "é😀 mail: ann.b+c@ex-ample.co.uk, x", "a@b.c_d@e.f%g@h.i", "1.2.3.4.5.6.7.8", "999.1.1.1 255.0.0.255",
           "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 555-1234 +49 30 1234567890123456", "+4111 1111 1111 1111",
           "0000000255.1.1.1", "@@ a@b a@b. a@b.c.", "1" * 3000, "1 " * 3000, "a" * 50_000, "a@" * 3000, "+1" + "-" * 3000]


def test_base_spans(rows):
    rng = random.Random(5)
    pieces = ["@", ".", "1", "25", "+4", " ", "-", "a", "b.c", "(", ")", "4111111111111111", "é", "%", "\n", "9.9.9.9", "x@y.z"]
    texts = SAMPLES + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(1500)]
    found = find_personal_data(rows(*enumerate(texts))).select("doc_id", written(F.col("base")).alias("spans")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row["spans"] == expected(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_further_kinds(rows):
    texts = ["IBAN DE89 3704 0044 0532 0130 00 here", "IBAN DE88 3704 0044 0532 0130 00 here", "call (555) 555-0100 now",
             "see (555) 555-0100 now", "SSN 078-05-1120", "part 078-05-1120"]
    found = find_personal_data(rows(*enumerate(texts))).orderBy("doc_id").select(written(F.col("further")).alias("spans"))
    assert [row["spans"] for row in found.collect()] == [
        "iban:5:32", "", "national_phone:5:19", "", "social_security:4:15", ""]


def test_context_reaches_over_earlier_matches(rows):
    docs = rows((1, "Phone: 212-555-0100, 212-555-0101"), (2, "SSN 078-05-1120, 078-05-1121; 078-05-1122"),
                (3, "Phone: 212-555-0100" + " and" * 10 + " 212-555-0101"), (4, "212-555-0100, 212-555-0101"))
    found = find_personal_data(docs).select("doc_id", written(F.col("further")).alias("spans")).collect()
    assert {row["doc_id"]: row["spans"] for row in found} == {
        1: "national_phone:7:19,national_phone:21:33", 3: "national_phone:7:19", 4: "",
        2: "social_security:4:15,social_security:17:28,social_security:30:41"}
    assert {row["doc_id"]: row["text"] for row in redact(docs).collect()} == {
        1: "Phone: [NATIONAL_PHONE], [NATIONAL_PHONE]", 2: "SSN [SOCIAL_SECURITY], [SOCIAL_SECURITY]; [SOCIAL_SECURITY]",
        3: "Phone: [NATIONAL_PHONE]" + " and" * 10 + " 212-555-0101", 4: "212-555-0100, 212-555-0101"}


def test_redacted(rows):
    docs = rows((1, "mail a@b.cd or +1 (555) 555-1234, card 4111 1111 1111 1111 at 9.9.9.9"), (2, None), (3, "1 2 3"))
    found = redact(docs)
    assert found.schema == docs.schema
    assert {row["doc_id"]: row["text"] for row in found.collect()} == {
        1: "mail [EMAIL] or [PHONE], card [CARD] at [IP]", 2: None, 3: "1 2 3"}


def test_many_matches_take_linear_time(rows):
    def seconds(n):
        docs = rows((1, " ".join(f"user{k}@mail.org" for k in range(n))), parts=1)
        start = time.perf_counter()
        row = find_personal_data(docs).select(F.size("base").alias("n"), F.element_at("base", -1)["end"].alias("end"), F.length(written(F.col("base")))).first()
        assert row["n"] == n and row["end"] == sum(len(f"user{k}@mail.org ") for k in range(n)) - 1
        return time.perf_counter() - start

    seconds(100)  # compiles the query
    assert seconds(16_000) < 12
