"""Chat formatting: conversations from messages that quote each other, without the quotes.

Lines that begin with ``>`` are quotes, nested as deep as they have such marks.  Neighbouring
lines of one level are a passage.  Quoted passages are normalised, hashed as a whole, by line and
by runs of words that line breaks don't change, and looked up among what messages say themselves;
the message they come from is the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.bloom import may_contain
from pacetrail.llm.components import connected_components
from pacetrail.llm.text import bind, stored, whole, window_hashes

QUOTE = r"^(?:[ \t]*>)+"
#: Runs of RUN words are hashed, and of each NEAR neighbouring ones the least hash is kept: passages
#: with RUN + NEAR - 1 words in a row in common always share one.
RUN, NEAR = 8, 4
#: Most 8-byte words of the filter that tells which hashes are quoted anywhere; it has one for two hashes.
MAX_FILTER_BLOCKS = 1 << 20


def parsed_lines(text: str | Column) -> Column:
    """The text's lines as array<struct<level, line>>: level 0 is the message's own, quote marks are removed."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE, 0)
        level = F.length(F.regexp_replace(marks, "[^>]", ""))
        return F.struct(level.alias("level"), F.when(level > 0, F.regexp_replace(line, QUOTE + " ?", "")).otherwise(line).alias("line"))

    return F.transform(F.split(whole(text), "\n"), parse)


def _plain(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def passage_key(text: Column) -> Column:
    """A hash of a text that spacing, line breaks and case don't change; null without letters or digits.

    The hash is odd if the text has RUN words or more, and else even.
    """
    is_long = lambda plain: (F.size(F.split(plain, " ")) >= RUN).cast("long")
    return bind(_plain(text), lambda plain: F.when(plain != "", F.xxhash64(plain).bitwiseAND(F.lit(-2)) + is_long(plain)))


def passages(lines: Column) -> Column:
    """Neighbouring lines of one level together: array<struct<level, lines>>."""
    begins = F.filter(F.transform(lines, lambda x, i: F.when((i == 0) | (F.get(lines, i - 1)["level"] != x["level"]), i)), lambda i: i.isNotNull())
    return bind(begins, lambda at: F.transform(at, lambda i, k: F.struct(
        lines[i]["level"].alias("level"),
        F.transform(F.slice(lines, i + 1, F.coalesce(F.get(at, k + 1), F.size(lines)) - i), lambda x: x["line"]).alias("lines"))))


def passage_keys(lines: Column) -> Column:
    """Hashes of a passage: the whole, its lines, and some of its runs of words; odd ones are those of long texts."""
    joined = F.array_join(lines, "\n")
    runs = bind(F.split(_plain(joined), " "), lambda words: window_hashes(words, RUN))
    least = bind(runs, lambda h: F.when(F.size(h) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(h) - (NEAR - 1), F.lit(1))), lambda i: F.array_min(F.slice(h, i, NEAR)))).otherwise(h))
    odd = F.transform(least, lambda h: h.bitwiseOR(F.lit(1)))
    return F.array_distinct(F.filter(F.concat(F.array(passage_key(joined)), F.transform(lines, passage_key), odd), lambda k: k.isNotNull()))


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message, in reply order: thread_id, conv_id, turn, role, body, quote_levels, reply_to_conv, reply_to_turn.

    A quoted passage belongs to the first message of the same conversation that says it, or, if
    none does, of the conversation with the least id below this one.  Other conversations are
    searched only for passages of eight words or more, since anyone may say a short line.  A message replies to the
    latest message it quotes at the outermost level of which an original is known.  Conversations that quote others join
    their thread, whose id is its least conv_id.  Rows are sorted by thread, conversation and
    turn, so each message comes after the one it replies to.

    Common lines cost nothing extra: the lookup holds one row per hash and conversation, and hashes
    that nobody quotes are left out before they are stored.
    messages needs conv_id, turn, role and text; other columns are ignored.  Null text has an
    empty body, a message that only quotes has one too, and null ids are never linked.
    """
    parsed = stored(messages.select("conv_id", "turn", "role", parsed_lines("text").alias("lines")), "quotations")
    parts = parsed.select("conv_id", "turn", F.explode(passages(F.col("lines"))).alias("part"))
    keys = lambda wanted: parts.where(wanted).select("conv_id", "turn", F.col("part.level").alias("level"), F.explode(passage_keys(F.col("part.lines"))).alias("key"))
    quotes = stored(keys("part.level > 0"), "quotations")
    blocks = min(MAX_FILTER_BLOCKS, 1 + quotes.count() // 2)
    own = keys("part.level = 0").where(may_contain(quotes.select("key"), F.col("key"), blocks))
    said = stored(own.groupBy(F.col("conv_id").alias("from_conv"), "key").agg(F.min("turn").alias("from_turn")), "quotations")

    quoted = quotes.groupBy("conv_id", "turn", F.col("key").alias("quoted")).agg(F.min("level").alias("level"))
    near = stored(quoted.join(said, (F.col("quoted") == F.col("key")) & (F.col("conv_id") == F.col("from_conv")) & (F.col("from_turn") < F.col("turn")), "left")
                  .select("conv_id", "turn", "level", "quoted", "from_conv", "from_turn"), "quotations")
    first = said.groupBy("key").agg(F.min(F.struct("from_conv", "from_turn")).alias("source"))
    far = near.where(F.col("from_conv").isNull() & (F.pmod("quoted", F.lit(2)) == 1)).drop("from_conv", "from_turn").join(first, F.col("quoted") == F.col("key"))
    far = far.where(F.col("source.from_conv") < F.col("conv_id")).select("conv_id", "turn", "level", "source.*")
    found = near.where(F.col("from_conv").isNotNull()).drop("quoted").unionByName(far)
    replies = stored(found.groupBy(F.col("conv_id").alias("reply_conv"), F.col("turn").alias("reply_turn")).agg(
        F.max(F.struct((-F.col("level")).alias("outer"), (F.col("from_conv") == F.col("conv_id")).alias("own"), "from_conv", "from_turn")).alias("parent")), "quotations")

    across = replies.where(F.col("parent.from_conv") != F.col("reply_conv")).select(F.col("parent.from_conv").alias("a"), F.col("reply_conv").alias("b"))
    threads = connected_components(across)
    body = F.btrim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n"), F.lit(" \t\r\n"))
    linked = (parsed.join(replies, (F.col("conv_id") == F.col("reply_conv")) & (F.col("turn") == F.col("reply_turn")), "left")
              .join(threads, F.col("conv_id") == F.col("node"), "left"))
    out = linked.select(
        F.coalesce("component", "conv_id").alias("thread_id"), "conv_id", "turn", "role", body.alias("body"),
        F.array_max(F.transform("lines", lambda x: x["level"])).alias("quote_levels"),
        F.col("parent.from_conv").alias("reply_to_conv"), F.col("parent.from_turn").alias("reply_to_turn"))
    return stored(out, "quotations").repartitionByRange("thread_id", "conv_id", "turn").sortWithinPartitions("thread_id", "conv_id", "turn")
