"""Repaired conversations against every possible edit. All conversations here are made up, and damaged on purpose, for the tests."""

import random
import re
from functools import cache
from hashlib import sha256
from itertools import product

from inkstream.llm import dialogue_repair, queries

SOUND = re.compile("(s?(ua)+)?")
SPACE = " \t\n\x0b\f\r"


def best_of_all(turns):
    """The cheapest edits among all combinations of an edit per turn and up to two inserted turns around each."""
    inserts = [("", 0, ""), ("I", 2, "u"), ("I", 2, "a"), ("II", 4, "ua"), ("II", 4, "au")]
    choices = [inserts]
    for turn in turns:
        extra = turn.isupper()
        choices.append([("D", 3, "")] + ([] if turn == "-" else [("K", extra, turn.lower()), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]))
        choices.append(inserts)
    found = (("".join(e for e, _, _ in some), sum(c for _, c, _ in some), "".join(r for _, _, r in some)) for some in product(*choices))
    return min((cost, edits) for edits, cost, roles in found if SOUND.fullmatch(roles))[::-1]


def test_cheapest_edits_of_short_conversations():
    assert dialogue_repair.cheapest_edits("") == ("", 0)
    rng = random.Random(5)
    for turns in [*"-suaoSUAO", *map("".join, product("-suaoSUA", repeat=2)), *("".join(rng.choices("-suaoSUAO", k=3)) for _ in range(60))]:
        assert dialogue_repair.cheapest_edits(turns) == best_of_all(turns), turns


def best_by_words(turns):
    """The same by comparing whole edit lists, over states named by the last role."""

    @cache
    def rest(i, last, inserted=0):
        due = "a" if last == "u" else "u"
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            options.append((2, "I", rest(i, due, inserted + 1)))
        if i < len(turns):
            options.append((3, "D", rest(i + 1, last)))
            extra = int(turns[i].isupper())
            if turns[i] != "-":
                options.append((2 + extra, "R", rest(i + 1, due)))
                if turns[i].lower() == due or turns[i] in "sS" and last == "":
                    options.append((extra, "K", rest(i + 1, turns[i].lower())))
        return min((cost + then[0][0], letter + then[0][1]) if then else (cost, letter) for cost, letter, *then in options) if options else (10**9, "")

    return rest(0, "")[::-1]


def test_cheapest_edits_of_longer_conversations():
    rng = random.Random(6)
    for n in range(4, 200):
        turns = "".join(rng.choices("-suaoSUAO", (1, 1, 6, 6, 1, 1, 2, 2, 1), k=n))
        assert dialogue_repair.cheapest_edits(turns) == best_by_words(turns), turns


def plain_report(turns):
    rows = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    kinds, letters, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, "", set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            kinds[fault] += 1
        letter = role[:1] if role[:1] and role[:1] in "sua" else "o"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    edits, cost = best_by_words(letters)
    lines, left, last = [], iter(rows), ""
    for edit in edits:
        row = None if edit == "I" else next(left)
        due = "assistant" if last == "u" else "user"
        if edit != "D":
            role, text = (row[1] if edit == "K" else due), (row[2] if row else "")
            lines.append(f"{role}:{text}")
            last = role[0]
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *kinds.values(), illegal, cost, edits, sha256("\n".join(lines).encode()).hexdigest())


def test_report_of_damaged_conversations(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No", "Why? ", "", " \n", "Ünd\x0b", None, "a" * 100_000 + "!", "Two\nlines."]
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(texts), 1)
            for c in range(60) for _ in range(rng.randint(1, 9))]
    rows += rows[:20] + [(77, i, ("user", "assistant")[i % 2], f"{i}.", 1) for i in range(250)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    every = spark.range(80).withColumnRenamed("id", "conv_id")
    found = {r.conv_id: tuple(r)[1:] for r in queries.repair_report(turns, every).collect()}
    assert found == {c: plain_report([(t, r or "", x or "") for conv, t, r, x, _ in rows if conv == c]) for c in range(80)}
    assert queries.repair_report(turns.limit(0), every.limit(0)).count() == 0
