"""Cheapest repair of conversations whose turns were lost, repeated, cut off or given the wrong role.

A whole conversation is an optional system turn followed by pairs of user and assistant turns.  Turns can be
kept (K, free), given the role that is due (R, 2), deleted (D, 3), or an empty one inserted (I, 2).
Blank turns and repeats of an earlier turn must go; a turn that stops without ``.``, ``!`` or ``?`` costs
1 wherever it stays.

The edits are a shortest path through a lattice of (turns read, role of the last one).  An auction finds it:
every node has a price, never more than its distance to the end.  A path is extended over an arc whose cost is
just the drop in price; where there is none, the last node's price rises to the best offer and the path
contracts.  Searches start at the last turns and go back, so each soon meets nodes whose price is final, and a
conversation takes time in proportion to its length.  Final prices show every arc of a cheapest repair;
taking the first in the order D, I, K, R at each node gives the repair whose letters sort first.

Turns are ordered by ``turn`` (nulls first), equal ones by role and text.  A null text is blank; a null
role fits nowhere.  Rows without a conversation id are one conversation.  Other columns are dropped.

Spark sorts the turns; a task keeps one letter per turn of the current conversation, and its texts pass by.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Role initials: none so far, system, user, assistant.
STATES = "^sua"
FULL = {"u": "user", "a": "assistant"}
# The role that is due after each state, as a position in STATES; a system turn may only come first.
DUE = (2, 2, 3, 2)
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# Repairs of conversations up to this length are remembered, as most look alike.
SHORT = 64


def _arcs(turns: str, node: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next node), sorted by edit.

    ``turns`` has a letter per turn: its role's initial (o for one that fits nowhere), in capitals if the
    turn is truncated, or x if it must go.
    """
    at, state = divmod(node, 4)
    due = DUE[state]
    if at < len(turns):
        turn = turns[at]
        yield "D", DELETE, node + 4
        yield "I", INSERT, 4 * at + due
        if turn != "x":
            cut = TRUNCATED if turn.isupper() else 0
            role = STATES.find(turn.lower())
            if role == due or role == 1 and state == 0:
                yield "K", cut, 4 * at + 4 + role
            yield "R", REROLE + cut, 4 * at + 4 + due
    else:
        yield "I", INSERT, 4 * at + due


def _prices(turns: str) -> array:
    """The cost of repairing what follows each node."""
    n = len(turns)
    price, final = array("q", bytes(32 * (n + 1))), bytearray(4 * (n + 1))
    # A conversation may end before its first turn or after an assistant's.
    final[4 * n] = final[4 * n + 3] = 1
    for at in range(n, -1, -1):
        if at < n:
            least = min(price[4 * at + 4:4 * at + 8])
            price[4 * at:4 * at + 4] = array("q", [least] * 4)
        for origin in range(4 * at, 4 * at + 4):
            path = [] if final[origin] else [origin]
            while path:
                node = path[-1]
                offer, after = min((cost + price[after], after) for _, cost, after in _arcs(turns, node))
                if price[node] < offer:
                    price[node] = offer
                    if len(path) > 1:
                        path.pop()
                elif final[after]:
                    for node in path:
                        final[node] = 1
                    path = []
                else:
                    path.append(after)
    return price


def cheapest_edits(turns: str) -> str:
    """One letter per edit of the cheapest repair; of equally cheap ones, the first in ASCII order."""
    price, node, edits = _prices(turns), 0, []
    while node < 4 * len(turns) or price[node]:
        edit, _, node = next(arc for arc in _arcs(turns, node) if price[node] == arc[1] + price[arc[2]])
        edits.append(edit)
    return "".join(edits)


COLUMNS = ("conv_id", "step", "edit", "turn", "old_role", "fault", "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Lists of edited turns (``COLUMNS``); each conversation's letters come before its turns."""
    remembered = lru_cache(1 << 16)(cheapest_edits)
    current, letters, edits, step, last = None, [], None, 0, "^"

    def insert(out: list) -> None:
        nonlocal step, last
        while step < len(edits) and edits[step] == "I":
            last = STATES[DUE[STATES.index(last)]]
            out.append((current, step, "I", None, None, None, FULL[last], ""))
            step += 1

    for batch in batches:
        out = []
        for conv, letter, turn, role, fault, text in zip(*(column.to_pylist() for column in batch.columns)):
            if letter is not None:
                if edits is not None:
                    insert(out)
                    letters, edits = [], None
                letters.append(letter)
                continue
            if edits is None:
                word = "".join(letters)
                edits, current, step, last = (remembered if len(word) <= SHORT else cheapest_edits)(word), conv, 0, "^"
            insert(out)
            edit = edits[step]
            if edit == "D":
                out.append((conv, step, edit, turn, role, fault, None, None))
            else:
                last = STATES[DUE[STATES.index(last)]] if edit == "R" else role[0]
                out.append((conv, step, edit, turn, role, fault, FULL[last] if edit == "R" else role, text))
            step += 1
        yield out
    if edits is not None:
        out = []
        insert(out)
        yield out


def _reports(rows: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    """One tuple per conversation, see :func:`repair_report`."""
    edits, started = [], False

    def report() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
        return (current, gaps, *faults.values(), illegal, cost, "".join(edits), digest.hexdigest())

    for batch in rows:
        out = []
        for conv, step, edit, turn, old_role, fault, role, text in batch:
            if step == 0:
                if started:
                    out.append(report())
                started, current, edits, digest, before = True, conv, [], hashlib.sha256(), None
                faults, illegal, cost, turns, first = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, [0, 0, 0], True
            edits.append(edit)
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (edit in "KR" and fault == "truncated") * TRUNCATED
            if edit != "I":
                initial = (old_role or "")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if fault:
                    faults[fault] += 1
                if turn is not None and (not turns[2] or turn != turns[1]):
                    turns = [turn if not turns[2] else turns[0], turn, turns[2] + 1]
            if edit != "D":
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        yield out
    if started:
        yield [report()]


def _in_order(turns: DataFrame) -> DataFrame:
    """Every turn twice, sorted by conversation: first all letters for the lattice, then all turns with their texts."""
    text, role, slim = F.col("text"), F.col("role"), F.col("slim")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = turns.select("conv_id", F.col("turn").cast("long"), "role", "text").withColumn("copy", copy)
    fault = (F.when(~F.coalesce(text.rlike(r"[^ \t-\r]"), F.lit(False)), "blank").when(F.col("copy") > 1, "duplicate")
              .when(~text.rlike(r"[.!?][ \t-\r]*\z"), "truncated"))
    initial = F.coalesce(F.when(role.rlike("^[sua]"), F.substring(role, 1, 1)), F.lit("o"))
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
               .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    # Letters and turns need the same order, so letters come with the start and the hash of their text.
    both = (rows.withColumns({"fault": fault, "head": F.substring(text, 1, 64), "hash": F.xxhash64(text)})
                .withColumn("letter", letter).withColumn("slim", F.explode(F.array(F.lit(True), F.lit(False)))))
    return (both.select("conv_id", F.when(slim, F.col("letter")).alias("letter"), "turn", "role", "fault",
                        F.when(~slim, text).alias("text"), "slim", "head", "hash", "copy")
                .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("slim"), "turn", "role", "head", "hash", "copy")
                .select("conv_id", "letter", "turn", "role", "fault", "text"))


def _run(turns: DataFrame, make, fields: str) -> DataFrame:
    """``make`` applied to the sorted turns of every task; ``fields`` follow the conversation's id."""
    rows = _in_order(turns)
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, {fields}"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"string": pa.string(), "long": pa.int64()}
        types = []

        def watched():
            for batch in batches:
                types[:] = [batch.schema.field("conv_id").type, *(kinds[field.split()[1]] for field in fields.split(", "))]
                yield batch

        for out in make(watched()):
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return rows.mapInArrow(run, schema)


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order of ``step``.

    ``role`` and ``text`` are the repaired turn's, null where it was deleted.  ``fault`` is the first of blank,
    duplicate and truncated that holds; ``turn`` and ``old_role`` are null for inserted turns.
    """
    return _run(turns, _repaired, "step long, edit string, turn long, old_role string, fault string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, the repair's cost and edits, and a digest of the repaired turns.

    ``gaps`` counts missing numbers between the first and last turn, ``illegal`` neighbours whose roles can't
    follow each other.  ``repaired_sha256`` covers ``role:text`` of all repaired turns, joined by newlines.
    """
    return _run(turns, lambda batches: _reports(_repaired(batches)),
                "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
