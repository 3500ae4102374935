"""Column expressions for whole texts: words, word windows, and places where a pattern matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.session import new_run_dir

#: Characters between words; a word is a longest run of any others.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def whole(text: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The text's words in order; an empty array where there are none."""
    trimmed = F.btrim(whole(text), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_count(text: str | Column) -> Column:
    """How many words the text has."""
    return F.regexp_count(whole(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def window_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` neighbouring tokens; empty for fewer tokens.

    ``tokens`` must be a bound value or a plain column, as it is read once per window.
    """
    hashes = F.transform(tokens, lambda w, i: F.xxhash64(w, *(F.get(tokens, i + k) for k in range(1, width))))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(tokens) - (width - 1), F.lit(0)))


SPAN = "struct<start:int,end:int,found:string,before:string,after:string>"
#: Matches placed in one go; each of them copies the list of those before it.
BLOCK = 128


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of a pattern: array<struct<start, end, found, before, after>>.

    Positions count code points from 0, ``end`` is exclusive, ``before`` and ``after`` hold up to
    ``context`` characters towards the matches next to it.  The text between matches gives the
    positions, so any length of text takes two scans.  Matches are placed in blocks, so that very
    many in one text take little longer each than a few.  The pattern must not match the empty string.
    """
    empty = F.array().cast(f"array<{SPAN}>")

    def add(found: Column, gaps: Column, acc: Column, i: Column) -> Column:
        start = acc["at"] + F.length(gaps[i])
        end = start + F.length(found[i])
        before, after = (F.right(gaps[i], F.lit(context)), F.left(gaps[i + 1], F.lit(context))) if context else (F.lit(""), F.lit(""))
        span = F.struct(start.alias("start"), end.alias("end"), found[i].alias("found"), before.alias("before"), after.alias("after"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).cast(f"array<{SPAN}>").alias("spans"))

    def block(found: Column, gaps: Column, first: Column, at: Column) -> Column:
        each = F.sequence(first, F.least(first + BLOCK, F.size(found)) - 1)
        return F.aggregate(each, F.struct(at.alias("at"), empty.alias("spans")), lambda acc, i: add(found, gaps, acc, i), lambda acc: acc["spans"])

    def begins(found: Column, gaps: Column) -> Column:
        """Where the text of each block begins."""
        steps = F.transform(found, lambda f, i: F.length(gaps[i]) + F.length(f))
        return bind(steps, lambda s: F.aggregate(
            F.sequence(F.lit(0), F.size(s) - 1, F.lit(BLOCK)), F.array(F.lit(0)),
            lambda acc, i: F.concat(acc, F.array(F.element_at(acc, -1) + F.aggregate(F.slice(s, i + 1, F.lit(BLOCK)), F.lit(0), lambda x, y: x + y)))))

    def placed(found: Column, gaps: Column) -> Column:
        return bind(begins(found, gaps), lambda at: F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK)), lambda first, b: block(found, gaps, first, at[b]))))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, empty).otherwise(
        bind(F.split(text, pattern), lambda gaps: placed(found, gaps))))


def listed(kinds: dict[str, Column]) -> Column:
    """Spans of several kinds as text, kind:start:end joined by commas, by start and then in the order of ``kinds``."""
    names = F.array(*(F.lit(k) for k in kinds))

    def ranked(rank: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))

    everything = F.concat(*(ranked(rank, spans) for rank, spans in enumerate(kinds.values())))
    return F.array_join(F.transform(F.sort_array(everything), lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until the frame has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that no later job computes it again.

    Any executor can read the files, whichever others are lost.
    """
    folder = new_run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
