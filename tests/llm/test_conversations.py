"""Conversation repair and the prefix trie against plain versions. All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashscope.llm.prefix_trie import DoubleArray, prefix_trie
from crashscope.llm.repair import BLANK, REPEATED, TRUNCATED, cheapest_edits, conversation_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, kind string, digest int, edits int"


def plain_repair(turns):
    """The cheapest edits by searching whole repairs in the order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, made = heapq.heappop(heap)
        if (at, made[-1:]) in done:
            continue
        done.add((at, made[-1:]))
        if at == len(turns) and made[-1:] in ("", "a"):
            return cost, letters
        steps = [(2, "I", at, role) for role in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((3, "D", at + 1, ""))
            if fault not in (BLANK, REPEATED):
                more = fault == TRUNCATED
                steps += [(more, "K", at + 1, initial or "?"), *((2 + more, "R", at + 1, role) for role in "ua")]
        for price, letter, then, role in steps:
            if role in ("", "s") and (not role or not made) or made[-1:] + role in ("u", "su", "ua", "au"):
                heapq.heappush(heap, (cost + price, letters + letter, then, made + role))


def test_cheapest_edits_match_a_search_of_all_repairs():
    draw = random.Random(2)
    for _ in range(3000):
        turns = [(draw.choice("ssuuaax") if draw.random() < 0.97 else "", draw.choice([None] * 5 + [BLANK, REPEATED, TRUNCATED])) for _ in range(draw.randrange(9))]
        assert cheapest_edits(turns) == plain_repair(turns), turns


def test_a_very_long_conversation_is_repaired_in_linear_time():
    cost, letters = cheapest_edits([("u", None)] * 50_000)
    assert cost == 2 * 25_000 and letters.count("R") == 25_000 and set(letters) == {"K", "R"}


@pytest.fixture(scope="module")
def turns(spark):
    more = ("x", 1, 2)
    rows = [
        (1, 0, "system", "Be brief.", *more),
        (1, 1, "user", "Hello?", *more),
        (1, 2, "assistant", "Good day.", *more),
        (2, 0, "user", "Where to?", *more),
        (2, 0, "user", "Where to?", *more),
        (2, 4, "user", "and then", *more),
        (3, None, "assistant", "Well.", *more),
        (3, 1, None, "Who?", *more),
        (3, 2, "user", None, *more),
        (4, 7, "assistant", " \n", *more),
        (None, 0, "user", "Lost.", *more),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_faults_and_edits_of_odd_conversations(turns):
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 2, 6, "KDR"),
        3: (0, 1, 0, 0, 2, 7, "RRD"),
        4: (0, 1, 0, 0, 0, 3, "D"),
    }


def test_repaired_turns_follow_the_edits(turns):
    repaired = repaired_turns(turns, conversation_repairs(turns)).orderBy("conv_id", "position").collect()
    by_id = defaultdict(list)
    for r in repaired:
        assert r.position == len(by_id[r.conv_id])
        by_id[r.conv_id].append((r.role, r.text))
    assert by_id[1] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Good day.")]
    assert by_id[2] == [("user", "Where to?"), ("assistant", "and then")]
    assert 4 not in by_id and None not in by_id
    for made in by_id.values():
        roles = [role[0] for role, _ in made if role != "system"]
        assert roles == ["u", "a"] * (len(made) // 2)


def test_report_covers_conversations_without_turns(spark, turns):
    empty = hashlib.sha256().hexdigest()
    ids = spark.createDataFrame([(1,), (4,), (9,), (9,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    assert sorted(found) == [1, 4, 9]
    assert found[1].sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hello?\nassistant:Good day.").hexdigest()
    assert found[4].sha256 == found[9].sha256 == empty and found[9].cost == 0 and found[9].edits == ""
    assert repair_report(turns.limit(0), ids.limit(0)).count() == 0


def plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved, rows = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[k] for k in below) if below else 1
        saved[node] = sum(saved[k] for k in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows[min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest] += 1
    return rows


@pytest.mark.parametrize("turns_per_shard", [2, 9, 1000])
def test_trie_matches_a_plain_one_however_it_is_cut(spark, turns_per_shard):
    draw = random.Random(turns_per_shard)
    conversations = {i: tuple(("user", draw.choice(["é", "bb", ""])) for _ in range(draw.randrange(6))) for i in range(90)}
    conversations |= {i: (("user", "hello"), ("assistant", "hi")) for i in range(90, 140)}  # a large group of copies
    rows = [(c, d, *t, "x", 1, 2) for c, turns in conversations.items() for d, t in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x", 1, 2)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    assert Counter(map(tuple, prefix_trie(table, ids, turns_per_shard).select(names).collect())) == plain_trie(conversations)


def test_trie_of_nulls_and_of_nothing(spark, turns):
    odd = spark.createDataFrame([(1, None, None, None), (2, 5, "", "")], "conv_id long, turn long, role string, text string")
    assert {(r.depth, r.n_convs) for r in prefix_trie(odd).collect()} == {(0, 2), (1, 2)}
    assert prefix_trie(turns.limit(0)).count() == 0


def test_double_array_holds_every_prefix_once():
    draw = random.Random(4)
    items = [bytes([i]) for i in range(40)]
    sequences = sorted([draw.choice(items) for _ in range(draw.randrange(7))] for _ in range(3000))
    trie = DoubleArray(sequences)
    prefixes = {tuple(s[:d]) for s in sequences for d in range(len(s) + 1)}
    assert len(trie.nodes) == len(set(trie.nodes)) == len(prefixes)
    assert len({trie.path(list(p))[-1] for p in prefixes}) == len(prefixes)


def test_turn_order_ignores_row_order(turns):
    shuffled = conversation_repairs(turns.orderBy(F.rand(3)))
    assert shuffled.exceptAll(conversation_repairs(turns)).count() == 0
