import hashlib
import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from logtally.llm import conversations as c

LEGAL = re.compile("(s?(ua)+)?")


def by_hand(rows):
    """Tries all edits of one conversation: rows of (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.rstrip("\x20\t\n\x0b\f\r")
        faults.append("b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "-")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, roles, inserted):
        """Cheapest (cost, audit, turns) from row i on; ``roles`` ends with what was said last."""
        tried = []
        if i == len(rows):
            if LEGAL.fullmatch(roles):
                tried.append((0, "", ()))
        else:
            _, role, text = rows[i]
            extra = 3 * (faults[i] == "t")
            tried.append(add(4, "D", None, best(i + 1, roles, 0)))
            if faults[i] not in "bd":
                tried.append(add(extra, "K", (role, text), best(i + 1, grown(roles, (role or "x")[0]), 0)))
                tried += [add(3 + extra, "R", (new, text), best(i + 1, grown(roles, new[0]), 0)) for new in ("user", "assistant")]
        if inserted < 2:
            tried += [add(3, "I", (new, ""), best(i, grown(roles, new[0]), inserted + 1)) for new in ("user", "assistant")]
        return min((t for t in tried if t), key=lambda t: t[:2], default=None)

    def grown(roles, new):
        """What was said, cut to what decides how it may go on."""
        roles += new
        return "s" + "ua" * ("ua" in roles) + "u" * roles.endswith("u") if re.fullmatch("s(ua)*u?", roles) else "ua" * ("ua" in roles) + "u" * roles.endswith("u") if re.fullmatch("(ua)*u?", roles) else "x"

    def add(cost, edit, turn, rest):
        return rest and (cost + rest[0], edit + rest[1], ((turn,) if turn else ()) + rest[2])

    cost, audit, turns = best(0, "", 0)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [(r or "x")[0] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    text = "\n".join(f"{r}:{t}" for r, t in turns)
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, text


def all_of(spark, rows, slices=5):
    turns = c.in_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int").repartition(slices))
    plans = c.repairs(turns)
    text = {}
    for r in sorted(c.repaired(turns, plans).collect(), key=lambda r: (r.at, r.step)):
        text.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    sums = {r.conv_id: r.sha256 for r in c.checksums(c.repaired(turns, plans)).collect()}
    assert sums == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in text.items()}
    return {r.conv_id: (*r[1:8], "\n".join(text.get(r.conv_id, []))) for r in plans.collect()}


def made_up(seed, conversations, longest):
    """Chat turns made up for the test, with faults of all kinds."""
    rng = random.Random(seed)
    texts = ["Hello.", "Why?", "No", "yes!  ", " \t", "", "a. b", None, "é!"]
    return [(conv, rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts) or None if rng.random() < 0.5 else f"t{rng.randrange(99)}.", 7)
            for conv in range(conversations) for _ in range(rng.randrange(1, longest))]


def grouped(rows):
    groups = {}
    for conv, turn, role, text, _ in rows:
        groups.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode())
    return {conv: sorted(turns, key=key) for conv, turns in groups.items()}


def test_repairs_equal_those_found_by_trying_all_edits(spark):
    rows = made_up(3, 150, 9)
    got = all_of(spark, rows)
    assert got == {conv: by_hand(turns) for conv, turns in grouped(rows).items()}


def test_long_conversations_are_derived_in_blocks(spark, monkeypatch):
    rows = made_up(5, 12, 60) + [(None, t, "user", f"{t}.", 0) for t in range(30)]
    want = all_of(spark, rows)
    monkeypatch.setattr(c, "BLOCK_BITS", 2)
    monkeypatch.setattr(c, "SHORT", 3)
    blocks = lambda codes: [{"codes": codes[i : i + 8], "spans": [{"first": f, "last": last, "cost": x, "audit": a} for last in c.ENDS for f, (x, a, _) in c.lightest(codes[i : i + 8], {last: 0}, set(c.ENDS)).items()] if i % 3 else []} for i in range(0, len(codes), 8)]
    rng = random.Random(1)
    for _ in range(300):
        codes = "".join(rng.choice("suuaaax") + rng.choice("----bdt") for _ in range(rng.randrange(1, 40)))
        whole = c.chained([{"codes": codes, "spans": []}])
        cost, audits, _ = c.chained(blocks(codes))
        assert (cost, "".join(audits)) == (whole[0], whole[1][0])
    assert all_of(spark, rows) == want


def test_clean_and_empty_input(spark):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi!", 0), (1, 2, "assistant", "Hello.", 0), (2, 5, "user", " ", 0), (2, 9, "user", " ", 0)]
    got = all_of(spark, rows)
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hi!\nassistant:Hello.")
    assert got[2] == (3, 2, 0, 0, 1, 8, "DD", "")
    empty = c.in_order(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert c.checksums(c.repaired(empty, c.repairs(empty))).withColumn("x", F.lit(1)).count() == 0
