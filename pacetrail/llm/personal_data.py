"""Personal data: patterns propose spans, checksums confirm them, and words nearby adjust their score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.text import listed, matches, whole

#: Possessive quantifiers (++) keep long runs from being tried again and again; a match may
#: begin inside such a run only where the last match ended (\G).
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Account numbers are as long as their country sets, so what follows one isn't taken for a part of it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    for n, codes in IBAN_COUNTRIES.items()) + r")(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Score of a span without context, and words near it that raise the score by CONTEXT_GAIN.
SCORES = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write)\b", "ip": r"(?i)\b(?:ip|address|host|server)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|pay)\b", "phone": r"(?i)\b(?:phone|tel|call|mobile|fax)\b",
    "iban": r"(?i)\b(?:iban|account|bank)\b", "national_id": r"(?i)\b(?:ssn|social security|national id)\b",
}
CONTEXT_GAIN, CONTEXT_LENGTH = 0.3, 40
BASE = ("email", "ip", "card", "phone")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(_characters(F.reverse(digits)), lambda c, i: F.when(
        i % 2 == 1, c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number passes the mod-97 check: first four characters last, A to Z as 10 to 35."""
    compact = F.regexp_replace(iban, r"\x20", "")
    value = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))
    return F.aggregate(F.transform(_characters(moved), value), F.lit(0), lambda rest, v: F.when(
        v < 10, rest * 10 + v).otherwise(rest * 100 + v) % 97) == 1


def _small_parts(found: Column) -> Column:
    small = lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)
    return F.forall(F.split(found, r"\."), lambda part: small(F.regexp_replace(part, "^0+", "")))


def find_personal_data(docs: DataFrame, min_score: float = 0.6) -> DataFrame:
    """One row per document: doc_id and one array of (start, end, found, before, after, score) per kind.

    E-mail addresses, IP addresses, card and phone numbers are kept whatever their score;
    account numbers and national ids need ``min_score``, which the latter reach only beside
    a word that names them.  Null and empty texts have none; repeated rows are scanned
    singly; columns other than doc_id and text are ignored.
    """
    text = whole("text")
    checks = {
        "email": (EMAIL, lambda found: F.lit(True)),
        "ip": (IP, _small_parts),
        "card": (CARD, lambda found: F.when(F.length(_digits(found)).between(14, 19), luhn(_digits(found))).otherwise(False)),
        "phone": (PHONE, lambda found: F.length(_digits(found)).between(10, 15)),
        "iban": (IBAN, mod97),
        "national_id": (NATIONAL_ID, lambda found: ~found.rlike("^(?:000|666|9)|-00-|-0000$")),
    }

    def spans(kind: str) -> Column:
        pattern, valid = checks[kind]
        confirmed = F.filter(matches(text, pattern, CONTEXT_LENGTH), lambda s: valid(s["found"]))
        score = lambda s: SCORES[kind] + F.when(s["before"].rlike(CONTEXT[kind]) | s["after"].rlike(CONTEXT[kind]), CONTEXT_GAIN).otherwise(0.0)
        scored = F.transform(confirmed, lambda s: s.withField("score", F.least(score(s), F.lit(1.0))))
        return scored if kind in BASE else F.filter(scored, lambda s: s["score"] >= min_score)

    return docs.select("doc_id", *(spans(kind).alias(kind) for kind in checks))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per document, all spans as text, a digest of the base kinds' spans, and the highest score."""
    found = find_personal_data(docs)
    kinds = {k: F.col(k) for k in SCORES}
    base = {k: kinds[k] for k in BASE}
    return found.select(
        "doc_id", *(F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in base.items()),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(kinds).alias("spans"),
        F.array_max(F.concat(*(F.transform(s, lambda x: x["score"]) for s in kinds.values()))).alias("top_score"))
