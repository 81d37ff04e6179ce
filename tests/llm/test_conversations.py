"""Repairs equal those of an exhaustive search; faults, ties and odd rows have their defined results.

All conversations here are made up for the tests.
"""

import hashlib
import random
from functools import cache

from shoplens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def _best(turns):
    """The cheapest edits and, among equals, the first in ASCII order, by trying all of them."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at, last, inserted):
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []
        due = follows[last][-1]
        if inserted < 3:
            options.append(add(2, "I", best(at, due, inserted + 1)))
        if at < len(turns):
            turn, cut = turns[at], int(turns[at].isupper())
            options.append(add(3, "D", best(at + 1, last, 0)))
            if turn != "x":
                options.append(add(2 + cut, "R", best(at + 1, due, 0)))
                if turn.lower() in follows[last]:
                    options.append(add(cut, "K", best(at + 1, turn.lower(), 0)))
        return min(options, default=(10 ** 9, ""))

    def add(cost, edit, rest):
        return rest[0] + cost, edit + rest[1]

    return best(0, "", 0)


def test_edits_equal_an_exhaustive_search():
    draw = random.Random(3)
    for _ in range(3000):
        turns = "".join(draw.choices("suaSUAxoO", [1, 5, 5, 1, 2, 2, 2, 1, 1], k=draw.randint(0, 9)))
        assert conversations.cheapest_edits(turns) == _best(turns)[1], turns


def test_long_conversations_take_linear_time():
    assert conversations.cheapest_edits("ua" * 20_000) == "K" * 40_000
    assert len(conversations.cheapest_edits("uxaauUoa" * 5_000)) >= 40_000


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi there"), (1, 1, "assistant", "Hi there"), (1, 4, "user", " \n"),
        (2, 5, "assistant", "Yes!"), (2, None, "system", "Be kind."),
        (3, None, None, None),
        (4, 0, "user", "Same?"), (4, 1, "user", "Same?"), (4, 2, "assistant", "No.  "),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    report = {r["conv_id"]: r.asDict() for r in conversations.repair_report(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[1] == {"conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 7,
                         "audit": "KKDD", "repaired_sha256": digest("user:Hello.\nassistant:Hi there")}
    assert report[2]["audit"] == "KIK" and report[2]["repaired_sha256"] == digest("system:Be kind.\nuser:\nassistant:Yes!")
    assert (report[2]["gaps"], report[2]["illegal"], report[2]["cost"]) == (0, 1, 2)
    assert (report[3]["audit"], report[3]["cost"], report[3]["repaired_sha256"]) == ("D", 3, digest(""))
    assert (report[4]["audit"], report[4]["duplicate"], report[4]["truncated"]) == ("KDK", 1, 0)
    edits = [tuple(r)[1:] for r in conversations.repair(turns).where("conv_id = 2").orderBy("step").collect()]
    assert edits == [(0, "K", None, "system", None, "system", "Be kind."), (1, "I", None, None, None, "user", ""),
                     (2, "K", 5, "assistant", None, "assistant", "Yes!")]


def test_random_conversations_over_many_batches(spark):
    draw = random.Random(8)
    rows = [(conv, draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "system", "tool", None, ""]),
             draw.choice(["a.", "b", "c!", "", None, "d? ", "long " * 2000 + "."])) for conv in range(60) for _ in range(draw.randint(1, 9))]
    turns = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 60
    for conv in range(60):
        mine = [r for r in rows if r[0] == conv]
        mine.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        seen, letters = set(), ""
        for _, _, role, text in mine:
            initial = role[0] if role and role[0] in "sua" else "o"
            gone = not (text or "").strip() or (role, text) in seen
            letters += "x" if gone else initial if text.strip()[-1] in ".!?" else initial.upper()
            seen.add((role, text))
        assert (got[conv]["cost"], got[conv]["audit"]) == _best(letters), letters


def test_empty_table_and_other_columns(spark):
    empty = spark.createDataFrame([], SCHEMA + ", step string, letter string, fault int")
    assert not conversations.repair(empty).collect() and not conversations.repair_report(empty).collect()
    one = spark.createDataFrame([(None, 0, "user", "x.", "a", "b", 1)], SCHEMA + ", step string, letter string, fault int")
    assert [r["audit"] for r in conversations.repair_report(one).collect()] == ["KI"]
