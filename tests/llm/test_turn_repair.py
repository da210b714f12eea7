"""Conversation repair against every possible way to edit short conversations.

All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from snowcart.llm.turn_repair import edit_turns, repair_reports

TURNS = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen
                   else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, initials, repaired lines) by trying all edits of all turns."""
    found = faults(rows)
    added = ["", "u", "a", "ua", "au"]
    options = [[(f"{'I' * len(x)}{e}", x, new) for x in added for e, new in (("K", role), ("R", "user"), ("R", "assistant"), ("D", None))
                if e == "D" or fault not in ("blank", "duplicate")] for (role, _), fault in zip(rows, found)]
    best = None
    for *edits, end in itertools.product(*options, added):
        cost, roles, lines = 2 * len(end), "", []
        for (done, new_turns, role), (_, text), fault in zip(edits, rows, found):
            cost += 2 * len(new_turns) + {"K": 0, "R": 2, "D": 3}[done[-1]] + (fault == "truncated" and role is not None)
            lines += [f"{ROLES[x]}:" for x in new_turns]
            roles += new_turns
            if role is not None:
                roles += role[:1] or "?"  # an empty role fits nowhere
                lines.append(f"{role}:{text}")
        if re.fullmatch("(s?(ua)+)?", roles + end):
            audit = "".join(e[0] for e in edits) + "I" * len(end)
            lines += [f"{ROLES[x]}:" for x in end]
            best = min(best or (cost, audit, lines), (cost, audit, lines))
    return best


def test_edits_are_the_cheapest(spark):
    draw = random.Random(7)
    texts = ["One.", "Two!", "cut off", "", " \n", "Five? ", "six\x0b", "Ünd."]
    conversations = {i: [(draw.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), draw.choice(texts))
                         for _ in range(1 + i % 4)] for i in range(120)}
    df = spark.createDataFrame([(i, 2 * t, *row) for i, rows in conversations.items() for t, row in enumerate(rows)], TURNS)
    got = {r.conv_id: r for r in repair_reports(df).collect()}
    assert set(got) == set(conversations)
    for i, rows in conversations.items():
        cost, audit, lines = cheapest(rows)
        r, found = got[i], faults(rows)
        assert (r.cost, r.audit) == (cost, audit), rows
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert r.gaps == len(rows) - 1


def test_long_conversation_spans_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = [(1, t, ["user", "assistant"][t % 2], f"turn {t}.") for t in range(2_000) if t % 100 != 7]
        edits = edit_turns(spark.createDataFrame(rows, TURNS)).collect()
        report = repair_reports(spark.createDataFrame(rows, TURNS)).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [e.place for e in edits] == list(range(1, len(edits) + 1))
    assert report.gaps == report.illegal == 20 and report.cost == 40
    roles = [e.role for e in edits if e.edit != "D"]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_nulls_repeats_and_other_columns(spark):
    rows = [(None, None, None, None, 1), (None, 3, "user", "Hi.", 2), (None, 3, "user", "Hi.", 3),
            (5, None, "user", "a.", 4), (5, 9, "assistant", None, 5)]
    df = spark.createDataFrame(rows, TURNS + ", fault int")
    got = {r.conv_id: r for r in repair_reports(df).collect()}
    assert (got[None].blank, got[None].duplicate, got[None].audit, got[None].gaps) == (1, 1, "DKDI", 0)
    assert (got[5].blank, got[5].audit, got[5].cost) == (1, "KDI", 5)


def test_empty_table(spark):
    assert repair_reports(spark.createDataFrame([], TURNS)).collect() == []
