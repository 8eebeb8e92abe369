"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from paneldash.llm import turn_repair as tr

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(kinds):
    """Lowest cost and first letters, by a search from the first turn on."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(kinds) and LEGAL.fullmatch(roles):
            return cost, letters
        options = [("I", 3, r) for r in "ua"]
        if at < len(kinds):
            role, fault = divmod(kinds[at], 3)
            extra = 3 * (fault == tr.TRUNCATED)
            options.append(("D", 4, ""))
            if fault != tr.REMOVED:
                options += [("K", extra, "sua?"[role]), *[("R", 3 + extra, r) for r in "ua"]]
        for letter, price, role in options:
            if re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, letters + letter, at + (letter != "I"), roles + role))
    raise AssertionError


def price(kinds, letters):
    """Cost of given letters, which end with those inserted at the end."""
    left = iter(kinds)
    return sum({"K": 0, "R": 3, "D": 4, "I": 3}[x] + (3 if x in "KR" and k % 3 == tr.TRUNCATED else 0)
               for x in letters for k in [0 if x == "I" else next(left)])


def letters_of(kinds, parts=1):
    """Letters found part by part, as several tasks would."""
    size = -(-len(kinds) // parts) or 1
    shares = [kinds[i:i + size] for i in range(0, len(kinds), size)]
    tables = [tr._part_tables(share) for share in shares]
    edge = [{"conv_id": 1, "task": k, "number": 0, "prices": p, "states": s}
            for k, (p, s) in enumerate(tables)]
    fitted = tr._fitted(edge)
    letters = ""
    for k, share in enumerate(shares):
        rows = [(1, k, kind, 0, "sua?"[kind // 3], b"", None, 1) for kind in share]
        letters += "".join(edit[0] for edit in tr._edits(rows, fitted[k, 0]))
    return letters


def test_letters_equal_a_full_search():
    rng = random.Random(4)
    for _ in range(250):
        kinds = [rng.randrange(tr.KINDS) for _ in range(rng.randint(1, 6))]
        cost, letters = cheapest(kinds)
        assert letters_of(kinds) == letters and price(kinds, letters) == cost, kinds
        assert letters_of(kinds, 3) == letters


def test_auction_finds_shortest_paths():
    rng = random.Random(5)
    for _ in range(60):
        arcs = {n: [(rng.randint(1, 9), rng.choice([m for m in range(9) if m != n]), "x")
                    for _ in range(3)] + [(rng.randint(20, 40), 9, "x")] for n in range(9)}
        lengths = dict.fromkeys(range(9), 99) | {9: 0}
        for _ in range(9):
            lengths |= {n: min(c + lengths[m] for c, m, _ in out) for n, out in arcs.items()}
        prices, settled = dict.fromkeys(range(10), 0), {9}
        for n in range(9):
            tr.auction(arcs, prices, settled, n)
        assert prices == lengths


def report(rows):
    """Expected row of one conversation with distinct turn numbers."""
    seen, kinds, faults, illegal, before = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    for _, _, role, text in rows:
        role, body = role or "", (text or "").strip(" \t\n\v\f\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen
                 else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        if before is not None:
            illegal += before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        kinds.append(3 * ("sua".find(before) if before and before in "sua" else 3)
                     + (0 if not fault else 1 if fault == "truncated" else 2))
    cost, letters = cheapest(kinds)
    lines, at, roles = [], 0, ""
    for letter in letters:
        role = "user" if roles[-1:] in ("", "s", "a") else "assistant"
        text = ""
        if letter != "I":
            role, text, at = rows[at][2] if letter == "K" else role, rows[at][3], at + 1
        if letter != "D":
            roles += role[0]
            lines.append(f"{role}:{text}")
    turns = [r[1] for r in rows if r[1] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (rows[0][0], gaps, *faults.values(), illegal, cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("tasks", [2, 40])
def test_reports_equal_a_plain_repair(spark, tasks):
    """Made-up chats; with 40 tasks most are shared by several."""
    rng = random.Random(6)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Hi.", "Yes!", "No", "", " \n", None, "What? ", "é", "a. ", "b\nc."]
    chats = [[(conv, turn, rng.choice(roles), rng.choice(texts))
              for turn in [None, *range(2, 9)] if rng.random() < 0.7] for conv in range(40)]
    chats = [chat for chat in chats if chat]
    rows = [row for chat in chats for row in chat]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", tasks == 2)
    try:
        got = tr.repair_report(tr.repair_conversations(df)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert sorted(map(tuple, got)) == [report(chat) for chat in chats]


def test_repeated_rows_other_columns_and_empty_table(spark):
    """Made-up chat in which one turn was stored five times."""
    rows = [("x", 1, "user", "Hi.", "?", 0)] + [("x", 2, "assistant", "Hello.", "?", 0)] * 5
    rows += [(None, None, None, None, None, 1)]
    df = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, digest string, kind int")
    got = {r.conv_id: r for r in tr.repair_report(tr.repair_conversations(df)).collect()}
    assert got["x"].audit == "KKDDDD" and got["x"].duplicate == 4 and got["x"].illegal == 4
    assert got["x"].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert got[None].audit == "D" and got[None].blank == 1
    assert tr.repair_report(tr.repair_conversations(df.limit(0))).count() == 0


def test_long_conversation(spark):
    """Made-up chat of 60,000 turns with a system turn in the middle."""
    df = spark.range(60_000).selectExpr(
        "1 AS conv_id", "id AS turn", "IF(id = 30000, 'system', IF(id % 2 = 0, 'user', 'assistant')) AS role",
        "concat(id, '.') AS text")
    row = tr.repair_report(tr.repair_conversations(df)).first()
    assert row.cost == 3 and row.audit == "K" * 30_000 + "R" + "K" * 29_999 and row.gaps == 0
