"""The repair of conversations against a search over all edits. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from tillroll.llm.conversations import cheapest_edits, repair_report

TURNS = "conv_id long, turn int, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def searched(initials, faults):
    """The cheapest audit by trying edits in order of cost, then of their letters."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, made = heapq.heappop(heap)
        if at == len(initials) and SOUND.fullmatch(made):
            return cost, audit
        state = at, made[-1:], len(made) == 1
        if state in seen:
            continue
        seen.add(state)
        due = [role for role in "ua" if any(SOUND.fullmatch(made + role + end) for end in ("", "a", "ua"))]
        for role in due:
            heapq.heappush(heap, (cost + 5, audit + "I", at, made + role))
        if at < len(initials):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, made))
            if faults[at] in "-t":
                extra = 5 * (faults[at] == "t")
                if initials[at] in "sua" and any(SOUND.fullmatch(made + initials[at] + end) for end in ("", "a", "ua")):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, made + initials[at]))
                for role in due:
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, made + role))


def test_cheapest_edits_equal_a_search():
    draw = random.Random(5)
    for _ in range(1500):
        count = draw.randint(0, 12)
        initials = "".join(draw.choice("suao" if draw.random() < 0.3 else "ua") for _ in range(count))
        faults = "".join(draw.choice("bdt-----") for _ in range(count))
        cost, audit, roles, turns = cheapest_edits(initials, faults)
        assert (cost, audit) == searched(initials, faults), (initials, faults)
        assert SOUND.fullmatch(roles.replace("-", ""))
        assert [turn for turn in turns if turn is not None] == list(range(count))


def test_long_conversations_stay_one():
    cost, audit, _, _ = cheapest_edits("ua" * 50_000 + "u", "-" * 100_001)
    assert (cost, audit.count("D"), audit.count("K")) == (2, 1, 100_000)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report(spark):
    rows = [(1, 0, "user", "How do I boil an egg?"), (1, 1, "assistant", "Eight minutes."), (1, 1, "assistant", "Eight minutes."),
            (1, 3, "user", "Thanks"), (1, 4, "assistant", "You are welcome! \n"), (2, None, "assistant", "Hello."), (2, 7, None, None),
            (3, 1, "system", "Be brief."), (3, 2, "user", "Name a colour."), (3, 3, "user", "Blue."), (None, 1, "user", "Anyone?")]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, None)], "conv_id long").union(turns.select("conv_id"))
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(turns.selectExpr("*", "1 AS at", "'x' AS fault"), ids).collect()}
    assert found == {
        1: (1, 0, 1, 1, 1, 6, "KDDDK", digest("user:How do I boil an egg?", "assistant:You are welcome! \n")),
        2: (0, 1, 0, 0, 1, 4, "DD", digest()),
        3: (0, 0, 0, 0, 1, 1, "KKR", digest("system:Be brief.", "user:Name a colour.", "assistant:Blue.")),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "D", digest())}
    assert repair_report(turns.limit(0)).count() == 0


def test_very_long_conversation_is_gathered_in_order(spark):
    rows = spark.range(20_000).selectExpr("7L AS conv_id", "int(id) AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('Turn ', id, '.') AS text").repartition(7)
    found = repair_report(rows).first()
    assert (found.audit, found.cost, found.gaps) == ("K" * 20_000, 0, 0)
    assert found.repaired_sha256 == digest(*(f"{('user', 'assistant')[n % 2]}:Turn {n}." for n in range(20_000)))
