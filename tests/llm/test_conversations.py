"""Conversation operators against plain statements of the same rules; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from barkeep.llm.conversations import gather_turns
from barkeep.llm.prefix_tree import COLUMNS, prefix_tree
from barkeep.llm.turn_repair import repair_turns

TREE_ROWS = "conv_id long, turns array<struct<role:string,text:string>>"
TURN_ROWS = "conv_id long, turns array<struct<turn:long,role:string,text:string>>, cost string"


def plain_tree(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Every node by listing the members of every opening."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    nodes = set()
    for node, inside in members.items():
        below = [m for m in members if m[:len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        listed = ",".join(map(str, sorted(ends.get(node, []))))
        nodes.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                   sum(len(m) == len(node) + 1 for m in below),
                   sum(not any(o[:len(m)] == m and len(o) > len(m) for o in below) for m in below), saved,
                   hashlib.sha256(listed.encode()).hexdigest()))
    return nodes


def made_up_conversations(seed: int, n: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    common = [("system", "be brief"), ("user", "aé"), ("assistant", "")]
    found = {i * 7 - 20: rng.choice([[], common[:1], common])
             + [(rng.choice(["user", "a"]), rng.choice("xyz") * rng.randrange(3)) for _ in range(rng.randrange(5))]
             for i in range(n)}
    return found | {10_000 + i: common for i in range(n // 2)}


def test_tree_equals_listing_every_opening(spark):
    for seed, n in ((1, 120), (2, 9), (3, 1), (4, 40)):
        made = made_up_conversations(seed, n)
        rows = spark.createDataFrame(list(made.items()), TREE_ROWS)
        found = prefix_tree(rows.repartition(3)).select(*COLUMNS).collect()
        assert len(found) == len(plain_tree(made)) and {tuple(r) for r in found} == plain_tree(made)


def test_tree_of_odd_rows(spark):
    assert prefix_tree(spark.createDataFrame([], TREE_ROWS)).count() == 0
    odd = spark.createDataFrame([(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (4, [("", "")])], TREE_ROWS)
    found = {r.depth: r for r in prefix_tree(odd.withColumn("key", F.lit(1)).withColumn("part", F.lit("x"))).collect()}
    assert set(found) == {0, 1}
    assert (found[0].n_convs, found[0].conv_id, found[0].n_children, found[0].n_leaves) == (5, 1, 1, 1)
    assert (found[1].n_convs, found[1].conv_id, found[1].parent_conv_id) == (3, 3, 1)
    assert found[1].ends_sha256 == hashlib.sha256(b"3,4,4").hexdigest()


def cheapest_edits(letters: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and initials over all edit sequences with up to one insertion before each turn and two at the end."""
    def edits(turns, roles):
        if not turns:
            yield 0, "", roles
        else:
            (role, fault), rest = turns[0], turns[1:]
            extra = fault == "truncated"
            choices = [(3, "D", "")]
            if fault in ("", "truncated"):
                choices += [(extra, "K", role)] + [(2 + extra, "R", r) for r in "ua"]
            for cost, initial, made in choices:
                for more, audit, full in edits(rest, roles + made):
                    yield cost + more, initial + audit, full

    def allowed(roles):
        body = roles.removeprefix("s")
        return not roles or (body and body == "ua" * (len(body) // 2))

    def inserted(cost, audit, roles):
        # Where each output role comes from: D adds none, the others one.
        slots = range(len(audit) + 1)
        for count in range(3):
            for places in itertools.combinations_with_replacement(slots, count):
                for added in itertools.product("ua", repeat=count):
                    out, text, at = [], [], 0
                    for i in slots:
                        for place, role in zip(places, added):
                            if place == i:
                                out.append(role)
                                text.append("I")
                        if i < len(audit):
                            text.append(audit[i])
                            if audit[i] != "D":
                                out.append(roles[at])
                                at += 1
                    yield cost + 2 * count, "".join(text), "".join(out)

    return min((cost, audit) for one in edits(letters, "") for cost, audit, roles in inserted(*one) if allowed(roles))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    kinds = {"": "Done {}.", "truncated": "Cut off {}", "blank": " \t"}
    plans = [[(rng.choice("suax"), rng.choice(["", "", "truncated", "blank"])) for _ in range(rng.randrange(5))]
             for _ in range(60)]
    names = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    rows = [(i, [(t, names[role], kinds[fault].format(t)) for t, (role, fault) in enumerate(plan)], "kept?")
            for i, plan in enumerate(plans)]
    for row in repair_turns(spark.createDataFrame(rows, TURN_ROWS)).collect():
        assert (row.cost, row.audit) == cheapest_edits(plans[row.conv_id]), plans[row.conv_id]
        roles = "".join(t.role[0] for t in row.repaired)
        assert not roles or roles.removeprefix("s") == "ua" * (len(roles) // 2) != ""


def test_faults_are_counted_once_for_each_turn(spark):
    turns = [(None, "user", "Hi."), (1, "user", "Hi."), (1, "assistant", "\u00a0"), (4, None, None), (4, "assistant", "So?\n")]
    rows = spark.createDataFrame([(1, turns, ""), (2, None, ""), (2, [], "")], TURN_ROWS)
    one, *sound = sorted(repair_turns(rows).collect(), key=lambda r: r.conv_id)
    assert (one.gaps, one.duplicate, one.truncated, one.blank, one.illegal) == (2, 1, 1, 1, 3)
    assert (one.cost, one.audit) == (9, "KDDDK")
    assert [(s.cost, s.audit, s.repaired, s.gaps) for s in sound] == [(0, "", [], 0)] * 2
    assert repair_turns(rows.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "user", "b"), (1, None, None, "c"), (1, 2, "user", None), (3, 0, "user", "z")],
                                 "conv_id long, turn long, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(rows).collect()}
    assert found == {1: [(None, "", "c"), (2, "user", ""), (2, "user", "b")], 3: [(0, "user", "z")]}
