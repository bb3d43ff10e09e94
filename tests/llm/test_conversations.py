"""Conversation repair against all possible edits. The conversations are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from hotgrid.llm import conversations

PATTERN = re.compile("(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def faults(turns: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Least (cost, edits, repaired text) over every way to edit a few turns."""
    wrong = faults(turns)
    found = []
    for edits in itertools.product(*("D" if f in ("blank", "duplicate") else "KUAD" for f in wrong)):
        for inserts in itertools.product(("", "u", "a", "ua", "au"), repeat=len(turns) + 1):
            roles, letters, lines, cost = inserts[0], "I" * len(inserts[0]), [f"{NAMES[r]}:" for r in inserts[0]], 3 * len(inserts[0])
            for edit, more, fault, (_, role, text) in zip(edits, inserts[1:], wrong, turns):
                cost += {"K": 0, "D": 4}.get(edit, 3) + 3 * len(more) + 3 * (fault == "truncated" and edit != "D")
                letters += {"U": "R", "A": "R"}.get(edit, edit) + "I" * len(more)
                if edit != "D":
                    name = role if edit == "K" else NAMES[edit.lower()]
                    roles += name[0]
                    lines.append(f"{name}:{text}")
                roles += more
                lines += [f"{NAMES[r]}:" for r in more]
            if PATTERN.fullmatch(roles):
                found.append((cost, letters, "\n".join(lines)))
    return min(found)


def test_audits_are_the_cheapest_edits(spark):
    rng = random.Random(5)
    rows = {c: sorted((t, rng.choice(["user", "user", "assistant", "assistant", "system", "tool"]), rng.choice(["A.", "B?", "C", " "]))
                      for t in range(c % 4 + 1)) for c in range(60)}
    table = [(c, *turn, "x") for c, turns in rows.items() for turn in turns]
    rng.shuffle(table)
    df = spark.createDataFrame(table, "conv_id long, turn long, role string, text string, repeated string")
    got = {r.conv_id: r for r in conversations.audits(df).collect()}
    for c, turns in rows.items():
        cost, letters, text = cheapest(turns)
        assert (got[c].cost, got[c].audit) == (cost, letters), turns
        assert got[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [
            faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]


def test_long_conversation_is_put_out_as_it_is_settled(monkeypatch):
    monkeypatch.setattr(conversations, "SETTLE", 50)
    short, kept = conversations.Conversation(1), []
    roles = random.Random(1).choices(["user", "assistant", "system"], k=3000)
    for i, role in enumerate(roles):
        kept += short.add(i, role, f"{i}.", False)
        assert len(short.waiting) < 200
    kept += short.finish()
    monkeypatch.setattr(conversations, "SETTLE", 10**9)
    whole = conversations.Conversation(1)
    for i, role in enumerate(roles):
        assert not list(whole.add(i, role, f"{i}.", False))
    assert kept == list(whole.finish())
    assert PATTERN.fullmatch("".join(r[8][0] for r in kept if r[2] != "D"))


def test_equal_hashes_do_not_join_different_sequences():
    edits = conversations.Sequences()
    edits.hash = [0]
    a = edits.extended(0, "K")
    edits.known = {k: a for k in range(ord("D"), ord("D") + 3)}
    b = edits.extended(0, "D")
    assert a != b and edits.letters(b) == "D" and edits.less(b, a)


def test_unusual_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hello."), (1, 3, "user", "Hello."), (2, None, "user", "  ")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.audits(df).collect()}
    assert (sorted(got[1].audit), got[1].gaps, got[1].blank, got[1].duplicate) == (list("DDIK"), 0, 1, 1)
    assert got[2].audit == "D" and got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert conversations.audits(df.where("false")).count() == 0
    edits = conversations.repair(df).where("conv_id = 1 AND edit <> 'D'").orderBy("step").collect()
    assert [(r.edit, r.role, r.text) for r in edits] == [("K", "user", "Hello."), ("I", "assistant", "")]
