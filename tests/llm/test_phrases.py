"""Phrases against a plain count of every phrase."""

import random
import re
from collections import Counter

from tillroll.llm.phrases import collocations, compact_paths, phrase_counts, phrase_edges

DOCS = "doc_id long, text string, lang string"


def made_up_texts(count=150, seed=3):
    draw = random.Random(seed)
    fixed = ["in the end of the day", "once upon a time there was a king", "New York", "a a a a a a"]
    rows = []
    for at in range(count):
        parts = [draw.choice(fixed) if draw.random() < 0.4 else " ".join(
            draw.choice(["the", "a", "king", "of", "time", "É", "york"]) for _ in range(draw.randint(1, 9)))
                 for _ in range(draw.randint(0, 12))]
        text = "".join(part + draw.choice([" ", ". ", "\n", ",", "\t ", " "]) for part in parts)
        rows.append((at, text, draw.choice(["en", "fr", None])))
    return rows + [(None, None, "en"), (1, "", None), (2, ".", "xx"), (3, "words that occur once", "en")]


def plain_counts(rows):
    counts, words = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for size in range(1, 5):
                for at in range(len(piece) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(piece[at:at + size])] += 1
    return counts, words


def plain_collocations(rows, min_count, most):
    counts, words = plain_counts(rows)
    result = []
    for lang, found in counts.items():
        often = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= min_count}
        scored = []
        for phrase, n in often.items():
            if any(len(other) > len(phrase) and 100 * m >= 80 * n and any(
                    other[at:at + len(phrase)] == phrase for at in range(len(other))) for other, m in often.items()):
                continue
            score, _, left, right = min((2_000_000 * n // (found[phrase[:k]] + found[phrase[k:]]), k,
                                         found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -n, " ".join(phrase).encode(), left, right))
        result += [(lang, rank, phrase.decode(), -n, left, right, words[lang], -score)
                   for rank, (score, n, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = sorted(tuple(row) for row in collocations(docs, min_count=5, most=25, bits=16).collect())
    assert found == plain_collocations(rows, 5, 25)
    assert len(found) > 40


def test_paths_join_edges_until_the_text_branches(spark):
    rows = [(at, "we the people of the united states do ordain", "en") for at in range(6)]
    rows += [(10 + at, "people of the united kingdom", "en") for at in range(3)]
    counts = phrase_counts(phrase_edges(spark.createDataFrame(rows, DOCS), 3, bits=16), 3)
    assert {(row.phrase, row.n) for row in compact_paths(counts).collect()} == {
        ("we the people of the", 6), ("people of the united", 9), ("of the united kingdom", 3),
        ("of the united states do ordain", 6)}


def test_texts_longer_than_a_block_and_empty_tables(spark):
    text = "one two three four five " * 300_000
    docs = spark.createDataFrame([(1, text, "en")], DOCS)
    found = {row.phrase: (row.a, row.n) for row in collocations(docs).collect()}
    assert found["one two three four"] == (300_000, 1_500_000)
    assert found["four five one two"] == (299_999, 1_500_000)
    assert collocations(docs.limit(0)).count() == 0
