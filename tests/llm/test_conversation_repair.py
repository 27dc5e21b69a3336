"""Conversation repair on turns made up for the tests, against trying every row of edits."""

import itertools
import random
import re

import pytest

from feedlake.llm import conversation_repair
from feedlake.llm.conversation_repair import cheapest_edits, repair_conversations
from feedlake.workspace import new_run_dir

SOUND = re.compile("(s?(ua)+)?")


def every_repair(initials, faults):
    """The least (cost, audit) among all rows of edits with up to two inserted turns in each gap."""
    choices = []
    for initial, fault in zip(initials, faults):
        more = fault == "t"
        keep = [(more, "K", initial), (2 + more, "R", "u"), (2 + more, "R", "a")]
        choices.append([(3, "D", "")] + (keep if fault not in "bd" else []))
    gaps = [(2 * len(new), "I" * len(new), new) for new in ("", "u", "a", "ua", "au")]
    steps = [gaps] + [part for choice in choices for part in (choice, gaps)]
    return min(
        (sum(cost for cost, _, _ in edits), "".join(letter for _, letter, _ in edits))
        for edits in itertools.product(*steps)
        if SOUND.fullmatch("".join(role for _, _, role in edits))
    )


def test_search_from_both_ends_finds_the_least_repair():
    rng = random.Random(3)
    cases = [(i, f) for n in (1, 2) for i in itertools.product("suao", repeat=n) for f in itertools.product("bdt-", repeat=n)]
    cases += [(rng.choices("suao", k=3), rng.choices("bt--", k=3)) for _ in range(60)]
    for initials, faults in cases:
        case = "".join(initials), "".join(faults)
        assert cheapest_edits(*case) == every_repair(*case), case


def test_pieces_join_to_the_search_of_the_whole():
    rng = random.Random(5)
    for _ in range(30):
        initials, faults = ("".join(rng.choices(signs, k=40)) for signs in ("suao", "bdt--"))
        ways = []
        for start, end in ((0, 9), (9, 30), (30, 40)):
            part = initials[start:end], faults[start:end]
            found = {(q, to): cheapest_edits(*part, q, (to,)) for q in range(4) for to in range(4)}
            ways.append({places: way for places, way in found.items() if way})
        whole = conversation_repair._joined(conversation_repair._joined(*ways[:2]), ways[2])
        assert min(whole[0, to] for to in (0, 3) if (0, to) in whole) == cheapest_edits(initials, faults)


TURNS = [
    # conversation, turn, role, text
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One."), (2, 4, "user", "One."), (2, 5, "assistant", "broken off"), (2, 6, "tool", " \t"),
    (3, None, None, None),
    (None, 3, "assistant", "Alone."), (None, 3, "assistant", "Alone."),
]


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "own") for t in TURNS], "conv_id long, turn long, role string, text string, span string")
    report, repaired = repair_conversations(turns, new_run_dir(spark, "test_repair"))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 7, "KDKD"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 1, 0, 1, 5, "IKD"),
    }
    rows = sorted((r.conv_id or 0, r.place, r.role, r.text) for r in repaired.collect())
    assert rows == [
        (0, 0, "user", ""), (0, 1, "assistant", "Alone."),
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 1, "assistant", "broken off"),
    ]
    report, repaired = repair_conversations(turns.limit(0), new_run_dir(spark, "test_repair"))
    assert report.count() == repaired.count() == 0


@pytest.mark.parametrize("same_turn", [False, True])
def test_a_long_conversation_is_cut_into_pieces(spark, same_turn):
    rng = random.Random(8)
    rows = [(9, 1 if same_turn else i, rng.choice(["user", "assistant", "tool"]), f"{i:05d}" + rng.choice([".", ""])) for i in range(1500)]
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), new_run_dir(spark, "test_repair"))
    rows.sort(key=lambda r: r[1:])
    initials = "".join(r[2][0].replace("t", "o") for r in rows)
    faults = "".join("-" if r[3].endswith(".") else "t" for r in rows)
    assert tuple(report.select("cost", "audit").first()) == cheapest_edits(initials, faults)
    roles = "".join(r.role[0] for r in repaired.orderBy("place").collect())
    assert SOUND.fullmatch(roles)
