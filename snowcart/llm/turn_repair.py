"""Repairing damaged conversations with the cheapest edits.

A conversation should open with a system turn or none, and then alternate between user
and assistant, ending with the assistant.  Logged ones lack turns, repeat them,
hold blank or cut-off ones or name the wrong role.  Edits mend that:

=========  ====  ==================================================================
edit       cost  meaning
=========  ====  ==================================================================
K(eep)     0     the turn stays as it is
R(erole)   2     it stays, with the role user or assistant
D(elete)   3     it goes; blank and repeated turns must
I(nsert)   2     an empty turn of user or assistant is added, before any turn or last
=========  ====  ==================================================================

A cut-off turn that stays costs 1 more.  Of equally cheap edits those whose initials come
first in the alphabet are taken.

The edits are a shortest path through a lattice: a row of nodes before each turn, one per
state (nothing yet, after system, after user, after assistant).  An auction finds it.  A
node's price is a lower bound of its distance to the end.  A path grows from a node along
the arc whose cost and next price add up to its last node's price; where there is none, that
price rises and the path shrinks.  Rows are taken from the last turn back, so each path ends
on reaching a row whose prices have converged.  Then exactly the arcs of shortest paths are
tight, and following the first letter among them gives the edits.

One row's prices decide the next one's, and only their differences matter, so a task reads a
conversation's turns backwards, keeping four numbers, and then forwards.  Its memory doesn't
grow with the conversation.  The turns of one conversation do pass through one task, which
a digest of the whole conversation needs anyway.

Turns go by ``turn`` (NULL first), then role and text.  NULL roles and texts count as one
space; a turn whose role is that, or empty, can't be kept as it is.  Turns with a NULL
conv_id form one conversation.  An empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
COST = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
#: States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next user or assistant turn, and the role that turn has.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: The insertions that complete a conversation in each state.
ENDING = ("", "II", "I", "")
WHITE = " \t\n\v\f\r"


def _state_after(state: int, edit: str, initial: str) -> int:
    if edit == "D":
        return state
    return SYSTEM if edit == "K" and initial == "s" else FOLLOWING[state]


def _cost(edit: str, fault: str | None) -> int:
    return COST[edit] + (CUT_OFF if fault == "truncated" and edit in "KR" else 0)


def _arcs(initial: str, fault: str | None, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of the arcs from a node; an insertion stays before the turn."""
    edits = "DI" if fault in ("blank", "duplicate") else "DIR"
    if "R" in edits and (initial == ROLE[FOLLOWING[state]][0] or (initial == "s" and state == START)):
        edits += "K"
    return [(edit, _cost(edit, fault), _state_after(state, edit, initial)) for edit in edits]


@functools.lru_cache(maxsize=1 << 16)
def solve_row(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """(distance to the end, edits up to the next turn) of each state before a turn,
    given the distances ``after`` it."""
    price, converged = [0] * 4, [False] * 4

    def lengths(state: int) -> list[tuple[int, str, int]]:
        return [(cost + (price if edit == "I" else after)[to], edit, to) for edit, cost, to in _arcs(initial, fault, state)]

    for origin in range(4):
        path = [origin]
        while not converged[origin]:
            length, edit, to = min(lengths(path[-1]))
            if price[path[-1]] < length:  # no tight arc: the price rises, the path shrinks
                price[path[-1]] = length
                path = path[:-1] or [origin]
            elif edit == "I" and not converged[to]:
                path.append(to)
            else:
                for state in path:
                    converged[state] = True

    def first_tight(state: int) -> str:
        edit, to = min((edit, to) for length, edit, to in lengths(state) if length == price[state])
        return edit + first_tight(to) if edit == "I" else edit

    return tuple(price), tuple(first_tight(state) for state in range(4))


def _with_faults(turns: DataFrame) -> DataFrame:
    """The turns, each conversation in one partition, with their first fault and ``nth``,
    counting turns of equal role and text."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    said = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    return rows.withColumn("nth", F.row_number().over(said)).withColumn(
        "fault", F.when(last == "", "blank").when(F.col("nth") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))


def _planned(turns: DataFrame) -> DataFrame:
    """The turns, last ones first, with ``plans``: the edits from each state up to the next turn."""
    rows = _with_faults(turns)

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, after = object(), ()
        for batch in batches:
            plans = []
            for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
                last, initial = conv_id != conversation, role[:1]
                if last:
                    conversation, after = conv_id, tuple(INSERT * len(edits) for edits in ENDING)
                price, plan = solve_row(initial, fault, after)
                after = tuple(p - min(price) for p in price)
                if last:
                    plan = [p + ENDING[functools.reduce(lambda at, edit: _state_after(at, edit, initial), p, state)]
                            for state, p in enumerate(plan)]
                plans.append(plan)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.list_(pa.string()))],
                                             names=[*batch.schema.names, "plans"])

    order = [F.desc(c) for c in ("turn", "role", "text", "nth")]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.sortWithinPartitions("conv_id", *order).mapInArrow(backwards, f"{columns}, plans array<string>")


def edit_turns(turns: DataFrame) -> DataFrame:
    """One row per edit, in order: conv_id, place (from 1), edit (its initial) and cost, role
    and text after it, and of the turn it applies to (NULL for insertions) turn, fault
    (blank, duplicate or truncated) and misplaced (its role can't follow the one before)."""
    planned = _planned(turns)

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, place, before = object(), START, 0, None
        for batch in batches:
            edits = []
            for row in batch.to_pylist():
                if row["conv_id"] != conversation:
                    conversation, state, place, before = row["conv_id"], START, 0, None
                initial, fault = row["role"][:1], row["fault"]
                for edit in row["plans"][state]:
                    state, place = _state_after(state, edit, initial), place + 1
                    made = {"conv_id": conversation, "place": place, "edit": edit, "cost": _cost(edit, fault)}
                    if edit == "I":
                        edits.append(made | {"role": ROLE[state], "text": ""})
                    else:
                        edits.append(made | {
                            "role": ROLE[state] if edit == "R" else row["role"], "text": row["text"], "turn": row["turn"],
                            "fault": fault, "misplaced": before is not None and before + initial not in ("su", "ua", "au")})
                before = initial
            yield pa.RecordBatch.from_pylist(edits, schema)

    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("turn", pa.int64()), ("fault", pa.string()),
                        ("misplaced", pa.bool_())])
    return planned.sortWithinPartitions("conv_id", "turn", "role", "text", "nth").mapInArrow(
        forwards, f"conv_id {kind.simpleString()}, place long, edit string, cost long, role string, text string, turn long, "
                  "fault string, misplaced boolean")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: gaps (turn numbers missing between the first and the last),
    how many turns are blank, duplicate, truncated and illegal (misplaced), cost and initials
    of the edits, and the SHA-256 of the repaired ``role:text`` lines."""
    kind = turns.schema["conv_id"].dataType
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, done, digest = None, [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["place"] == 1:
                    if report:
                        done.append(_finished(report, digest))
                    report = dict.fromkeys(names[1:7], 0) | {"conv_id": row["conv_id"], "audit": [], "turn": None}
                    digest = hashlib.sha256()
                    separator = ""
                report["audit"].append(row["edit"])
                report["cost"] += row["cost"]
                report["illegal"] += bool(row["misplaced"])
                if row["fault"]:
                    report[row["fault"]] += 1
                if row["turn"] is not None:
                    report["gaps"] += max(0, row["turn"] - report["turn"] - 1) if report["turn"] is not None else 0
                    report["turn"] = row["turn"]
                if row["edit"] != "D":
                    digest.update(f"{separator}{row['role']}:{row['text']}".encode())
                    separator = "\n"
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if report:
            yield pa.RecordBatch.from_pylist([_finished(report, digest)], schema)

    schema = pa.schema([("conv_id", to_arrow_type(kind)), *((n, pa.int64()) for n in names[1:7]),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    longs = ", ".join(f"{n} long" for n in names[1:7])
    return edit_turns(turns).mapInArrow(
        summarise, f"conv_id {kind.simpleString()}, {longs}, audit string, repaired_sha256 string")


def _finished(report: dict, digest) -> dict:
    return report | {"audit": "".join(report["audit"]), "repaired_sha256": digest.hexdigest()}
