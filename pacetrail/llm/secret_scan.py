"""Secret scans: known shapes of credentials, and strings too random to be words.

Known shapes are assigned passwords and tokens, access-key ids and long hexadecimal runs.
Beside them, long strings that mix letters and digits are measured by the Shannon entropy of
a sliding window, against a threshold for their character class; strings of well-known
harmless shapes are let through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.text import bind, listed, matches, whole

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
#: Bits a window must reach, by class: hexadecimal strings have 16 characters, others up to 67.
MIN_BITS = {r"^[0-9a-fA-F]+$": 3.1, r"^[A-Z0-9]+$": 3.6, r"^.": 3.8}
#: Harmless shapes: UUIDs, file paths and hyphenated words, identifiers in capitals or with few digits.
ALLOWED = [
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^[/]?(?:[A-Za-z]*[0-9]{0,4}[/_=-]+)+[A-Za-z]*[0-9]{0,4}$",
    r"(?i)example",
]


def window_entropy(value: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``width`` neighbouring characters of a string over ALPHABET.

    Moving the window changes two counts, and with them the sum of n * log2(n) from which
    the entropy follows, so each step costs the same whatever the width.
    """
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def step(codes: Column, acc: Column, i: Column) -> Column:
        entering, leaving = codes[i], F.get(codes, i - width)
        grown = F.get(acc["counts"], entering).cast("double")
        added = acc["total"] + term(grown + 1) - term(grown)
        shrunk = F.get(acc["counts"], leaving) + F.when(leaving == entering, 1).otherwise(0)
        total = added + F.coalesce(term(shrunk.cast("double") - 1) - term(shrunk.cast("double")), F.lit(0.0))
        counts = F.transform(acc["counts"], lambda n, k: n + (k == entering).cast("int") - F.coalesce((k == leaving).cast("int"), F.lit(0)))
        best = F.when(i >= width - 1, F.greatest(acc["best"], math.log2(width) - total / width)).otherwise(acc["best"])
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c) - 1)
    return bind(codes, lambda c: F.aggregate(F.sequence(F.lit(0), F.size(c) - 1), start, lambda acc, i: step(c, acc, i), lambda acc: acc["best"]))


def looks_random(value: Column) -> Column:
    """Whether a candidate string is too random for a word or name of its character class."""
    least = F.lit(None).cast("double")
    for shape, bits in reversed(MIN_BITS.items()):
        least = F.when(value.rlike(shape), bits).otherwise(least)
    allowed = F.lit(False)
    for shape in ALLOWED:
        allowed = allowed | value.rlike(shape)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(mixed & ~allowed, window_entropy(value) >= least).otherwise(False)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and the spans assign, access, hex and entropy.

    Each is an array of (start, end, found, before, after).  Null and empty texts have none;
    repeated rows are scanned singly; columns other than doc_id and text are ignored.
    """
    text = whole("text")
    return docs.select(
        "doc_id",
        F.filter(matches(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 12).alias("assign"),
        F.filter(matches(text, ACCESS), lambda s: F.length(s["found"]) >= 18).alias("access"),
        matches(text, HEX).alias("hex"),
        F.filter(matches(text, CANDIDATE), lambda s: looks_random(s["found"])).alias("entropy"),
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per document, all spans as text, and a digest of the spans of known shape."""
    found = find_secrets(docs)
    base = {k: F.col(k) for k in ("assign", "access", "hex")}
    return found.select(
        "doc_id", *(F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in base.items()),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(base | {"entropy": F.col("entropy")}).alias("spans"))
