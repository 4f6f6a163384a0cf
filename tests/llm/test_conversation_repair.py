"""Repair of made-up conversations, compared with trying all edits."""

import hashlib
import itertools
import random
import re

import pytest

from clicklens.llm import conversation_repair as cr

TURNS = "conv_id long, turn long, role string, text string"
GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """By brute force over all edits of every turn and up to two turns inserted in each gap."""
    found = []
    choices = [["D"] if fault in (cr.BLANK, cr.REPEATED) else ["D", "K", "Ru", "Ra"] for _, fault in turns]
    for edits in itertools.product(*choices):
        for inserts in itertools.product(["", "u", "a", "ua", "au"], repeat=len(turns) + 1):
            cost, roles, audit = 0, "", ""
            for (initial, fault), edit, insert in zip([*turns, ("", None)], [*edits, ""], inserts):
                cost += cr.INSERT * len(insert) + {"D": cr.DELETE, "R": cr.REROLE}.get(edit[:1], 0)
                cost += cr.CUT_OFF * (fault == cr.TRUNCATED and edit != "D")
                roles += insert + {"D": "", "K": initial, "": ""}.get(edit, edit[1:])
                audit += "I" * len(insert) + edit[:1]
            if GOOD.fullmatch(roles):
                found.append((cost, audit))
    return min(found)


@pytest.mark.parametrize("prices", [{}, {"INSERT": 1}, {"INSERT": 1, "DELETE": 3}, {"DELETE": 9, "INSERT": 2}])
@pytest.mark.parametrize("prime", [cr._PRIME, 3])
def test_cheapest_edits_equal_brute_force(monkeypatch, prices, prime):
    """Also at other prices, where inserting pays, and with hashes that often collide."""
    for name, price in prices.items():
        monkeypatch.setattr(cr, name, price)
    rng = random.Random(4)
    for _ in range(40):
        turns = [(rng.choice("suuaax"), rng.choice([None, None, None, cr.BLANK, cr.REPEATED, cr.TRUNCATED])) for _ in range(rng.randrange(4))]
        repair = cr.Repair(prime)
        for turn in turns:
            repair.turn(*turn)
        assert repair.result() == cheapest(turns), turns


def test_strings_compare_like_strings():
    rng = random.Random(2)
    strings, known = cr.EditStrings(prime=5), [("", 0)]
    for _ in range(400):
        text, node = rng.choice(known[-30:])
        letter = rng.choice("DK")
        known.append((text + letter, strings.add(node, ord(letter))))
    for (a, x), (b, y) in itertools.product(known[::7], repeat=2):
        assert strings.before(x, y) == (a < b)
        assert strings.string(x) == a


def test_faults_are_counted_and_repaired(spark):
    # Made-up conversations with one fault or more each.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes?"),
        (2, None, "user", "First."), (2, 3, "user", "Second."), (2, 3, "user", "Second."), (2, 7, "assistant", " \n"), (2, 8, "assistant", "cut off"),
        (3, 0, None, None), (None, 0, "user", "Lost."), (4, None, "assistant", "A."), (4, None, "user", "B."),
    ]
    summary, repaired = cr.repair_conversations(spark.createDataFrame([(*t, 1) for t in turns], TURNS + ", place int"))
    assert {r.conv_id: tuple(r)[1:] for r in summary.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 3, 7, "KRDDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 0, 2, "RR"),
    }
    lines = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {
        1: ["system:Be kind.", "user:Hi!", "assistant:Yes?"],
        2: ["user:First.", "assistant:Second."],
        4: ["user:A.", "assistant:B."],
    }
    sums = {r.conv_id: r.sha256 for r in cr.conversation_checksums(repaired).collect()}
    assert sums == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_no_turns_and_a_long_conversation(spark):
    summary, repaired = cr.repair_conversations(spark.createDataFrame([], TURNS))
    assert summary.count() == repaired.count() == cr.conversation_checksums(repaired).count() == 0
    turns = spark.range(60_001).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Text ', id, '.') text")
    summary, repaired = cr.repair_conversations(turns)
    assert tuple(summary.select("cost", "audit").first()) == (2, "K" * 60_000 + "D")
    assert repaired.count() == 60_000
