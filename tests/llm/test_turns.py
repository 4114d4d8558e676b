"""Repairs of conversations against a search over all edits."""

import hashlib
import random
import re
from heapq import heappop, heappush

from pyspark.sql import functions as F

from marketlake.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"
# made up for this test: sound, truncated and blank turns
TEXTS = ["Yes.", "No!", "Why? ", "and then", "so\n", "", " \t", None, "ok."]


def cheapest(rows):
    """Best-first search over audits; rows are (role, text) in order."""
    faults, seen = [], set()
    for role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else ".")
        seen.add((role, text))
    waiting = [(0, "", 0, ())]
    fits = lambda roles: re.fullmatch("s?(ua)*u?", "".join(r[:1] or " " for r, _ in roles))
    while waiting:
        cost, audit, at, out = heappop(waiting)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in out)):
            return faults, cost, audit, out
        options = [(5, "I", at, (*out, (role, ""))) for role in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            options.append((2, "D", at + 1, out))
            if faults[at] in ".t":
                extra = 5 * (faults[at] == "t")
                options += [(extra, "K", at + 1, (*out, rows[at]))]
                options += [(1 + extra, "R", at + 1, (*out, (new, text))) for new in ("user", "assistant")]
        for more, letter, then, new in options:
            if fits(new):
                heappush(waiting, (cost + more, audit + letter, then, new))


def direct(rows):
    """Summary of one conversation from its (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, cost, audit, out = cheapest([r[1:] for r in rows])
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (gaps, *map(faults.count, "bdt"), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_against_search(spark):
    rng = random.Random(3)
    rows = []
    for i in range(250):
        numbers = rng.sample(range(20), rng.randrange(1, 7)) + rng.choices([None, 3], k=rng.randrange(2))
        rows += [(i if i else None, n, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                  rng.choice(TEXTS), "clash") for n in numbers]
    rows += rows[40:60]     # repeated rows
    got = turns.summarise(turns.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    assert len(got) == len({r[0] for r in rows})
    for own, *figures in got:
        assert tuple(figures) == direct([r[1:4] for r in rows if r[0] == own]), own


def test_long_conversation_spreads_over_blocks(spark, monkeypatch):
    """Blocks change no result, whatever their size."""
    monkeypatch.setattr(turns, "BLOCK_BITS", 3)
    rng = random.Random(4)
    rows = [(7, n, rng.choice(["user", "assistant"]), f"Text {n}" + rng.choice(["", ".", "."]), "") for n in range(600)]
    table = spark.createDataFrame(rows, SCHEMA)
    small = turns.summarise(turns.repair(table)).collect()
    monkeypatch.setattr(turns, "BLOCK_BITS", 20)
    assert small == turns.summarise(turns.repair(table)).collect()
    assert len(small) == 1 and len(small[0].audit) >= 600


def test_repaired_turns(spark):
    """The steps hold the repaired conversation itself."""
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi.", ""), (1, 2, "user", "Hi.", ""), (1, 3, "user", "Hello!", "")]
    steps = turns.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("place", "step").collect()
    assert [(s.edit, s.fault, s.old_role, s.role, s.text) for s in steps] == [
        ("K", ".", "system", "system", "Be kind."), ("K", ".", "user", "user", "Hi."),
        ("D", "d", "user", "user", "Hi."), ("R", ".", "user", "assistant", "Hello!")]


def test_empty_table(spark):
    assert turns.summarise(turns.repair(spark.createDataFrame([], SCHEMA))).count() == 0
