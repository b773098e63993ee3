"""Repair of made-up, deliberately damaged conversations, against a search over all edits."""

import hashlib
import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from moodweave.llm.conversation_repair import Repair, conversation_reports, repair_conversations

ALLOWED = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, edits and result of the best repair, by trying every edit at every place with at most four insertions in a row."""
    found = faults(turns)

    @lru_cache(None)
    def rest(i, roles, inserted):
        options = [(0, "", ())] if i == len(turns) and roles in ("", "a") else []
        if inserted < 4:
            for new in "ua":
                if roles != new and (new == "u" or roles == "u"):
                    cost, edits, lines = rest(i, new, inserted + 1)
                    options.append((cost + 5, "I" + edits, ({"u": "user", "a": "assistant"}[new] + ":", *lines)))
        if i < len(turns):
            (role, text), fault = turns[i], found[i]
            cost, edits, lines = rest(i + 1, roles, 0)
            options.append((cost + 2, "D" + edits, lines))
            if fault not in ("blank", "duplicate"):
                for new, edit, name in ((role[:1], "K", role), ("u", "R", "user"), ("a", "R", "assistant")):
                    if (new == "s" and not roles) or (new == "u" and roles != "u") or (new == "a" and roles == "u"):
                        cost, edits, lines = rest(i + 1, new, 0)
                        options.append((cost + (edit == "R") + 5 * (fault == "truncated"), edit + edits, (f"{name}:{text}", *lines)))
        return min(options, default=(10 ** 6, "", ()))
    return rest(0, "", 0)


def random_turns(rng, n):
    texts = ["Fine.", "Why?", "cut", "", " \n", "Yes! ", "No.", *(f"{i}." for i in range(40))]
    roles = ["user", "assistant"] * 4 + ["system", " ", "", "tool"]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(n)]


def test_repair_is_the_cheapest_and_first_one():
    rng = random.Random(8)
    for case in range(1500):
        turns = random_turns(rng, rng.randint(0, 14)) if case % 3 else [("user", f"{i}.") for i in range(case % 11)]
        repair, got = Repair(), []
        for (role, text), fault in zip(turns, faults(turns)):
            got += repair.add(role, text, fault)
        cost, last = repair.end()
        got += last
        audit, lines = "".join(edit for edit, _, _ in got), tuple(f"{role}:{text}" for edit, role, text in got if edit != "D")
        assert (cost, audit, lines) == cheapest(turns)
        assert ALLOWED.fullmatch("".join(line[0] for line in lines))


def test_only_the_undecided_end_is_held():
    repair, given, longest = Repair(), 0, 0
    for i in range(20_000):
        given += len(list(repair.add(("user", "assistant")[i % 2], f"{i}.", None)))
        longest = max(longest, i + 1 - given)
    assert longest < 12


def test_reports_and_edits_of_a_table(spark):
    rng = random.Random(9)
    conversations = {i: random_turns(rng, rng.randint(1, 12)) for i in range(60)} | {None: random_turns(rng, 5)}
    rows = [(i, 2 * place if i != 3 else None, role, text or None, "old") for i, turns in conversations.items()
            for place, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in conversation_reports(table).collect()}
    assert set(got) == set(conversations)
    for i, turns in conversations.items():
        if i == 3:
            turns = sorted(turns, key=lambda x: (x[0], hashlib.md5(x[1].encode()).hexdigest()))
        cost, audit, lines = cheapest(turns)
        found, initials = faults(turns), [role[:1] for role, _ in turns]
        assert got[i][1:] == (0 if i == 3 else len(turns) - 1, *map(found.count, ("blank", "duplicate", "truncated")),
                              sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                              hashlib.sha256("\n".join(lines).encode()).hexdigest())
    edits = repair_conversations(table).where("conv_id = 5").orderBy("place").collect()
    assert "".join(r.edit for r in edits) == got[5].audit
    assert conversation_reports(table.where(F.lit(False))).count() == 0
