"""Conversation repair against a plain search over whole conversations.  All messages are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pacetrail.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def every_repair(messages, insertions=3):
    """(cost, audit, lines) of every way to edit messages (role, text, fault) with few insertions."""
    if insertions:
        for role in ("user", "assistant"):
            for cost, audit, lines in every_repair(messages, insertions - 1):
                yield cost + 2, "I" + audit, [f"{role}:", *lines]
    if not messages:
        yield 0, "", []
        return
    (role, text, fault), *rest = messages
    for cost, audit, lines in every_repair(rest, insertions):
        yield cost + 3, "D" + audit, lines
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            yield cost + extra, "K" + audit, [f"{role}:{text}", *lines]
            for new in ("user", "assistant"):
                yield cost + extra + 2, "R" + audit, [f"{new}:{text}", *lines]


def widest_search(messages):
    """The same over long conversations: the best (cost, audit, lines) per kind of ending, message by message."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_insertions(best):
        for _ in range(3):
            for last, (cost, audit, lines) in list(best.items()):
                new = after[last][-1]
                way = cost + 2, audit + "I", [*lines, f"{NAMES[new]}:"]
                best[new] = min(best.get(new, way), way)
        return best

    best = with_insertions({"": (0, "", [])})
    for role, text, fault in messages:
        found = {}
        for last, (cost, audit, lines) in best.items():
            ways = [(last, (cost + 3, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                extra, new = fault == "truncated", after[last][-1]
                ways.append((new, (cost + extra + 2, audit + "R", [*lines, f"{NAMES[new]}:{text}"])))
                if role[:1] and role[:1] in after[last]:
                    ways.append((role[:1], (cost + extra, audit + "K", [*lines, f"{role}:{text}"])))
            for end, way in ways:
                found[end] = min(found.get(end, way), way)
        best = with_insertions(found)
    return min(best[end] for end in ("", "a") if end in best)


def expected(rows):
    """The report of one conversation's (turn, role, text)."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, audit, lines = widest_search([(r, x, f) for (_, r, x), f in zip(rows, faults)])
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, size):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, "", "a"]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Ünï 日本.", "end. "]
    return [(rng.choice([None, *range(size)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for _ in range(size)]


def test_the_plain_search_finds_the_best_of_all_repairs():
    rng = random.Random(2)
    for _ in range(150):
        messages = [(rng.choice(["system", "user", "assistant", "tool"]), f"m{i}", rng.choice([None, None, "blank", "truncated"])) for i in range(rng.randrange(5))]
        sound = [r for r in every_repair(messages) if SOUND.fullmatch("".join(line[0] for line in r[2]))]
        assert widest_search(messages) == min(sound)


def test_blocks_give_the_answer_of_the_whole():
    rng = random.Random(4)
    for _ in range(150):
        messages = [(rng.choice("suao"), rng.choice("...bdt")) for _ in range(rng.randrange(1, 60))]
        names = {"b": "blank", "d": "duplicate", "t": "truncated", ".": None}
        want = widest_search([(r, "", names[f]) for r, f in messages])
        width = rng.randrange(1, 20)
        parts = [zip(*messages[i : i + width]) for i in range(0, len(messages), width)]
        cost, steps = repair.join_blocks(repair.block_paths(*("".join(c) for c in part)) for part in parts)
        assert (cost, "".join(edits for _, edits in steps)) == want[:2]


@pytest.mark.parametrize("block_bits", [2, 6])
def test_report(spark, monkeypatch, block_bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    conversations = {i: made_up(rng, rng.choice([1, 2, 3, 5, 8, 30])) for i in range(80)}
    conversations[500] = made_up(rng, 2000)
    conversations[501] = [(None, "user", "Same.")] * 300
    rows = [(i, *m, "clash", 1) for i, messages in conversations.items() for m in messages]
    table = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "clash", 1)], "conv_id long, turn long, role string, text string, block string, position int").repartition(7)
    every = spark.createDataFrame([(i,) for i in [*conversations, 900, 900, None]], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(table, every).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {i: expected(m) for i, m in conversations.items()} | {900: nothing}
    assert repair.repair_report(table.limit(0), every).where("cost = 0 and audit = ''").count() == len(conversations) + 1
