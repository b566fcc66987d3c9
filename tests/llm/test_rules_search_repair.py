"""Quality rules, ranked search and conversation repair on small rows, against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from lakeledger.llm import conversations, quality_rules, ranked_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_counts(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + step for i, window in enumerate(windows) if often[window] > 1 for step in range(3)}
    symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    repeated_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), symbols, repeated_lines, len(inside)


def test_measures_equal_a_plain_count():
    draw = random.Random(3)
    pieces = ["a", "b", "ç", "日本", "#", "x|y", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "a b a b a b\n"]
    for length in [0, 1, 2, 5, 40, 300] * 30:
        text = "".join(draw.choices(pieces, k=length))
        assert quality_rules.measure_text(text.encode())[:5] == plain_counts(text)
    assert quality_rules.measure_text(None) == (0,) * 6


def prose(draw: random.Random, words: int, letters: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijk", k=letters)) for _ in range(words))


def test_rules_compare_with_the_own_language_and_source(spark):
    draw = random.Random(4)
    rows = [(i, "en", "web", prose(draw, 60, 5), 1) for i in range(40)]
    rows += [(100 + i, "de", "web", prose(draw, 60, 9), 1) for i in range(40)]
    rows += [(200, "en", "web", prose(draw, 60, 9), 1), (201, "de", "web", prose(draw, 60, 9).replace(" ", " | "), 1)]
    rows += [(300, "en", "web", None, 1), (301, "en", "web", "", 1), (302, "de", "web", "one two three " * 4000, 1)]
    rows += [(400, None, None, prose(draw, 70, 30), 1), (None, "en", "web", prose(draw, 60, 5), 1), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, measure int").repartition(5)
    found = quality_rules.apply_rules(spark, docs).collect()
    assert len(found) == len(rows)
    assert {row.doc_id for row in found if row.base_failed} == {300, 301, 302}
    assert {row.doc_id for row in found if not row.kept} == {200, 201, 300, 301, 302}
    assert quality_rules.apply_rules(spark, docs.filter("false")).count() == 0


def test_sketches_of_parts_merge_to_the_whole(spark):
    rows = [("en", "web", n, n * 5, n % 7, 0, n % 3, 9) for n in range(50, 150)]
    names = "lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
    measured = spark.createDataFrame(rows, names)
    parts = [quality_rules.sketch(measured.filter(f"n_words % 2 = {part}")) for part in (0, 1)]
    merged = parts[0].union(parts[1]).groupBy("lang", "source", "measure", "bucket").sum("n")
    assert sorted(merged.collect(), key=str) == sorted(map(tuple, quality_rules.sketch(measured).collect()), key=str)


def plain_ranking(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def terms(text: str | None) -> list[str]:
        return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERM.findall(text or "")]

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None and terms(text)]
    words = sum(sum(counts.values()) for _, counts in held)
    rows = []
    for item, text in queries:
        scores = []
        for doc_id, counts in held:
            damping = 10 + 90 * counts.total() * len(held) // words
            score = 0
            for term in set(terms(text)) & set(counts):
                holding = sum(term in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * damping))
            if score:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("first_share", [1, 4])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, first_share):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCS", 7)
    monkeypatch.setattr(ranked_search, "FIRST_SHARE", first_share)
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", 60)
    draw = random.Random(5)
    vocabulary = ["the", "The", "É", "é", "x1", "日本", "İ", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, "-".join(draw.choices(vocabulary, weights, k=draw.randint(0, 30)))) for i in range(150)]
    docs += [(500, None), (501, " .,\n"), (502, "the " * 50_000), (None, "w1 w2"), docs[3], docs[3]]
    queries = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 9)))) for i in range(12)]
    queries += [(50, None), (51, "absent"), (52, "the"), queries[0]]
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(4)
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.search(spark, table, items, k=5)
    assert Counter(map(tuple, found.collect())) == Counter(plain_ranking(docs, queries, 5))
    assert ranked_search.search(spark, table.filter("false"), items).count() == 0
    assert ranked_search.search(spark, table, items.filter("false")).count() == 0


def plain_repair(turns: list[conversations.Turn]) -> tuple[int, str]:
    """The cheapest of all edits with at most two empty turns in a row."""
    found = []
    for inserted in product(["", "I", "II"], repeat=len(turns) + 1):
        for chosen in product("DKR", repeat=len(turns)):
            edits = inserted[0] + "".join(a + b for a, b in zip(chosen, inserted[1:]))
            roles, cost, rest = "", 0, iter(turns)
            for edit in edits:
                turn = next(rest) if edit != "I" else None
                cost += {"D": 3, "K": 0, "R": 2, "I": 2}[edit] + (edit in "KR" and turn.fault == "t")
                if edit in "KR" and turn.fault in "bd":
                    break
                if edit != "D":
                    roles += turn.initial if edit == "K" else "a" if roles[-1:] == "u" else "u"
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    found.append((cost, edits))
    return min(found)


def test_branch_and_bound_finds_the_cheapest_edits():
    draw = random.Random(6)
    for length in [0, 1, 2, 3, 4] * 8:
        turns = [conversations.Turn(draw.choice("suuaa "), draw.choice("bdt---")) for _ in range(length)]
        ways = [conversations.cheapest_edits(turns, conversations.START, goal) for goal in conversations.WHOLE]
        assert min(way for way in ways if way) == plain_repair(turns)


@pytest.mark.parametrize("section_turns", [2, 64])
def test_repair_of_made_up_conversations(spark, monkeypatch, section_turns):
    # All turns are made up for this test.
    monkeypatch.setattr(conversations, "SECTION_TURNS", section_turns)
    good = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hi!")]
    odd = [(2, None, "assistant", "Late."), (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 9, "assistant", "Becau")]
    repeated = [(3, 1, "user", "Again."), (3, 2, "assistant", "Yes."), (3, 3, "user", "Again."), (3, 4, None, None)]
    long = [(4, i, ("user", "assistant")[i % 2], f"{i}." + "x" * 1000 * (i == 7) + ".") for i in range(200) if i != 50]
    rows = [(*row, 0) for row in [*good, *odd, *repeated, *long, (None, 1, "user", "Whose?")]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(3)
    repairs, repaired = conversations.repair(spark, table)
    found = {row.conv_id: tuple(row)[1:] for row in repairs.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 6, "IKKDK"),
        3: (0, 1, 1, 0, 1, 6, "KKDD"),
        4: (1, 0, 0, 0, 1, 2, "K" * 50 + "I" + "K" * 149),
    }
    turns = [tuple(row)[3:] for row in sorted(repaired.filter("conv_id = 2").collect())]
    assert turns == [("user", ""), ("assistant", "Late."), ("user", "Why?"), ("assistant", "Becau")]
    assert repaired.filter("conv_id = 4").count() == 200
    empty = conversations.repair(spark, table.filter("false"))
    assert [part.count() for part in empty] == [0, 0]
