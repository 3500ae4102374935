"""Repair of damaged conversations with the fewest and cheapest edits.

A sound conversation has at most one system message, at its start, and then pairs of a user's
and an assistant's message.  Blank and repeated messages must go; every other message may be kept,
given another role or deleted, and empty messages may be inserted.  A depth-first branch-and-bound
search finds the cheapest edits: it keeps the best complete repair so far, drops a beginning that
cannot end cheaper, and drops one that reaches the same place no better than another did.

Long conversations are searched in blocks of neighbouring messages, each on its own and for every
role that may precede and end it.  A walk over the small tables of the blocks then joins them, so
one huge conversation is work for many tasks, and the answer is that of a search over the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.text import SPACE, stored

#: Messages of a block are those whose positions differ in the last bits only.
BLOCK_BITS = 6
#: Costs of edits, by their initials: keep, change role, delete, insert.  A truncated message that stays costs 1 more.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
NAMES = {"s": "system", "u": "user", "a": "assistant"}
#: What the repaired messages so far end with, and the roles that may follow; "" is an empty conversation.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Insertions that complete a conversation after its last message.
ENDINGS = {"": "", "s": "II", "u": "I", "a": ""}

Path = tuple[str, str, int, str]  # role before, role at the end, cost, initials of the edits


def options(role: str, fault: str, last: str) -> list[tuple[int, str, str]]:
    """Cost and initial of each edit that a message allows after ``last``, and what the conversation then ends with."""
    found = [(COSTS["D"], "D", last)]
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        # Only a system message that was there can come first.
        found.append((COSTS["R"] + extra, "R", NEXT[last][-1]))
        if role in NEXT[last]:
            found.append((COSTS["K"] + extra, "K", role))
    return found


def suffix_bounds(roles: str, faults: str) -> list[dict[str, int]]:
    """For every message and role before it, a cost that no repair from there on stays below, whatever it ends in."""
    bounds = [dict.fromkeys(NEXT, 0)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        taken = {last: min(cost + bounds[-1][new] for cost, _, new in options(role, fault, last)) for last in NEXT}
        once = {last: min(taken[last], COSTS["I"] + taken[NEXT[last][-1]]) for last in NEXT}
        bounds.append({last: min(taken[last], COSTS["I"] + once[NEXT[last][-1]]) for last in NEXT})
    return bounds[::-1]


def cheapest(roles: str, faults: str, before: str, end: str, bounds: list[dict[str, int]]) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair of some messages that come after ``before`` and end in ``end``.

    ``roles`` holds the messages' role initials (o for any other role), ``faults`` a letter for each:
    b blank, d duplicate, t truncated, or a dot.  Among equal costs the least edits in ASCII order win.
    Nothing is inserted after the last message.  None if no repair has that end.
    """
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, before)]
    while stack:
        cost, edits, i, last = stack.pop()
        if best and (cost + bounds[i][last], edits) > (best[0], best[1][: len(edits)]):
            continue
        if (i, last) in reached and reached[i, last] <= (cost, edits):
            continue
        reached[i, last] = cost, edits
        if i == len(roles):
            if last == end:
                best = min(best or (cost, edits), (cost, edits))
            continue
        steps = [(cost + more, edits + edit, i + 1, new) for more, edit, new in options(roles[i], faults[i], last)]
        steps.append((cost + COSTS["I"], edits + "I", i, NEXT[last][-1]))
        stack += sorted(steps, key=lambda s: (s[0] + bounds[s[2]][s[3]], s[1]), reverse=True)
    return best


@lru_cache(maxsize=1 << 16)
def block_paths(roles: str, faults: str) -> list[Path]:
    """The cheapest repair of a block for every role before it and at its end."""
    bounds = suffix_bounds(roles, faults)
    found = [(before, end, cheapest(roles, faults, before, end, bounds)) for before in NEXT for end in NEXT]
    return [(before, end, *path) for before, end, path in found if path]


def join_blocks(blocks: Iterable[list[Path]]) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest way through all blocks: its cost, and the role before and the edits of each block.

    Edits that cost the same are ordered by the blocks they differ in first, so it is enough to remember
    the order of the few ways that are still open.  The last entry holds what is inserted at the end.
    """
    costs, order, steps = {"": 0}, {"": 0}, []
    for paths in blocks:
        best = {}
        for before, end, cost, edits in paths:
            if before in costs:
                way = costs[before] + cost, order[before], edits, before
                best[end] = min(best.get(end, way), way)
        steps.append({end: (way[3], way[2]) for end, way in best.items()})
        costs = {end: way[0] for end, way in best.items()}
        order = {end: n for n, end in enumerate(sorted(best, key=lambda end: best[end][1:3]))}
    cost, _, last = min((costs[end] + COSTS["I"] * len(ENDINGS[end]), order[end], end) for end in costs)
    chosen = [(last, ENDINGS[last])]
    for step in reversed(steps):
        before, edits = step[last]
        chosen.append((before, edits))
        last = before
    return cost, chosen[::-1]


def applied(before: str, edits: str, roles: str) -> Iterator[tuple[int | None, str | None]]:
    """The repaired messages of a block: number of the message in the block and its new role.

    Inserted messages have no number, kept ones no new role.
    """
    last, at = before, 0
    for edit in edits:
        if edit == "K":
            last = roles[at]
            yield at, None
        elif edit in "RI":
            last = NEXT[last][-1]
            yield None if edit == "I" else at, NAMES[last]
        at += edit != "I"


def in_order(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with each message's ``position``, which grows in the order of the messages.

    Messages go by turn, those without one first, then by role and text.  Null roles and texts count as a
    blank.  A conversation may lie in several partitions.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.col("conv_id"), F.col("turn"), F.col("role")]
    # The start of a text is enough to cut between partitions, and keeps their bounds small.
    dealt = rows.repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
    return stored(dealt.withColumn("position", F.monotonically_increasing_id()), "ordered-messages")


def with_faults(ordered: DataFrame) -> DataFrame:
    """``ordered`` with ``initial`` (s, u, a or o) and ``fault`` (b, d, t or a dot): each message's first fault."""
    trimmed = F.btrim("text", F.lit(SPACE))
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
    marked = ordered.join(firsts.select("position", F.lit(True).alias("first")), "position", "left")
    fault = F.when(trimmed == "", "b").when(F.col("first").isNull(), "d").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".")
    initial = F.left("role", F.lit(1))
    return marked.select(*ordered.columns, F.when(initial.isin(*NAMES), initial).otherwise("o").alias("initial"), fault.alias("fault"))


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = zip(batch.column("roles").to_pylist(), batch.column("faults").to_pylist())
        paths = [[dict(zip(("before", "end", "cost", "edits"), p)) for p in block_paths(*b)] for b in blocks]
        kind = pa.list_(pa.struct([("before", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield batch.append_column("paths", pa.array(paths, kind))


LEGAL = {"su", "ua", "au"}
STEP = pa.struct([("first", pa.int64()), ("number", pa.int64()), ("before", pa.string()), ("edits", pa.string()), ("roles", pa.string())])


def _solve_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for blocks in batch.column("blocks").to_pylist():
            roles, faults = ("".join(b[c] for b in blocks) for c in ("roles", "faults"))
            cost, steps = join_blocks([tuple(p.values()) for p in b["paths"]] for b in blocks)
            places = [(b["first"], b["roles"]) for b in blocks] + [(None, "")]
            out.append({
                **{name: faults.count(letter) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))},
                "illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])),
                "cost": cost, "audit": "".join(edits for _, edits in steps),
                "steps": [{"first": first, "number": n, "before": before, "edits": edits, "roles": own}
                          for n, ((before, edits), (first, own)) in enumerate(zip(steps, places)) if edits]})
        fields = [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("steps", pa.list_(STEP))]
        columns = pa.array(out, pa.struct(fields)).flatten()
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *(name for name, _ in fields)])


def solve(ordered: DataFrame) -> DataFrame:
    """One row per conversation: its faults, cost and audit of the cheapest repair, and the ``steps`` that make it."""
    conv_type = ordered.schema["conv_id"].dataType.simpleString()
    listed = F.sort_array(F.collect_list(F.struct("position", "initial", "fault")))
    letters = lambda field: F.array_join(F.transform("listed", lambda m: m[field]), "").alias(field + "s")
    blocks = with_faults(ordered).groupBy("conv_id", F.shiftright("position", BLOCK_BITS).alias("block")).agg(listed.alias("listed"))
    blocks = blocks.select("conv_id", F.col("listed")[0]["position"].alias("first"), letters("initial").alias("roles"), letters("fault"))
    paths = "array<struct<before:string,end:string,cost:long,edits:string>>"
    solved = blocks.mapInArrow(_solve_blocks, f"conv_id {conv_type}, first long, roles string, faults string, paths {paths}")
    whole = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "roles", "faults", "paths"))).alias("blocks"))
    steps = "array<struct<first:long,number:long,before:string,edits:string,roles:string>>"
    return stored(whole.mapInArrow(_solve_conversations, (
        f"conv_id {conv_type}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, steps {steps}")), "repairs")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, number, place, position, role = [], [], [], [], []
        for row, step in enumerate(batch.column("step").to_pylist()):
            for n, (at, new) in enumerate(applied(step["before"], step["edits"], step["roles"])):
                owner.append(row)
                number.append(step["number"])
                place.append(n)
                position.append(None if at is None else step["first"] + at)
                role.append(new)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(owner, pa.int64())), *(pa.array(c, pa.int64()) for c in (number, place, position)), pa.array(role, pa.string())],
            names=["conv_id", "block", "place", "position", "new_role"])


def repaired_messages(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """conv_id, role and text of the repaired messages; they go by ``block``, then by ``place``."""
    conv_type = ordered.schema["conv_id"].dataType.simpleString()
    steps = repairs.select("conv_id", F.explode("steps").alias("step"))
    edits = steps.mapInArrow(_edited, f"conv_id {conv_type}, block long, place long, position long, new_role string")
    there = edits.where("position is not null").join(ordered.select("position", "role", "text"), "position")
    new = edits.where("position is null").select("*", F.lit(None).cast("string").alias("role"), F.lit("").alias("text"))
    return there.unionByName(new).select("conv_id", "block", "place", F.coalesce("new_role", "role").alias("role"), "text")


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of the lines role:text of each conversation, joined by newlines.

    A hash has to pass through a conversation in order, so this step alone, which does little more
    than read, runs through each one in a single task; it holds one message at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _hash_rows(done, batch.schema.field("conv_id").type)
        if state is not None:
            yield _hash_rows([(current, state.hexdigest())], batch.schema.field("conv_id").type)

    conv_type = repaired.schema["conv_id"].dataType.simpleString()
    lined_up = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    return lined_up.mapInArrow(digest, f"conv_id {conv_type}, repaired_sha256 string")


def _hash_rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([h for _, h in done], pa.string())], names=["conv_id", "repaired_sha256"])


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest repair and a hash of the repaired messages.

    messages needs conv_id, turn, role and text; other columns are ignored.  ``conversations`` (conv_id)
    names those to report; one without messages has zeros, an empty audit and the hash of nothing.  gaps
    counts the turn numbers missing between the first and the last.  A null conv_id is not reported.
    """
    ordered = in_order(messages.where("conv_id is not null"))
    repairs = solve(ordered)
    turns = ordered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    hashes = conversation_hashes(repaired_messages(ordered, repairs))
    every = conversations.select("conv_id").where("conv_id is not null").distinct()
    found = every.join(turns, "conv_id", "left").join(repairs.drop("steps"), "conv_id", "left").join(hashes, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
