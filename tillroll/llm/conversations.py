"""Repair of damaged conversations by the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's
turn. Turns may be kept, given another role, deleted or inserted. What the rest of a
conversation costs from each state is known from its end backwards; walking forward, the
first letter among the edits that keep to the least cost gives a unique result. The costs
are kept at every square-root-th turn only and computed again, stretch by stretch, on the
way forward.
"""

from __future__ import annotations

from math import inf, isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import materialise

SPACES = " \t\n\v\f\r"
DELETE, INSERT, RELABEL, UNFINISHED = 2, 5, 1, 5  # costs; keeping a turn costs nothing
ROLES = {"u": "user", "a": "assistant"}
# States: 0 nothing yet, 1 after the system turn, 2 after a user's turn, 3 after a pair.
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}  # first letter of the role: state before, after
_NEXT = (2, 2, 3, 2)  # the state after a turn with the role that is due
_DUE = "uuau"
_AT_END = (0, 10, 5, 0)
_LEGAL = {"su", "ua", "au"}


def _costs_before(initial: str, fault: str, after: tuple) -> tuple:
    """The least cost from each state before a turn, given those after it."""
    extra = UNFINISHED if fault == "t" else 0
    least = [DELETE + cost for cost in after]
    if fault not in "bd":
        for state in range(4):
            least[state] = min(least[state], RELABEL + extra + after[_NEXT[state]],
                               extra + after[_KEPT[initial][state]] if state in _KEPT.get(initial, ()) else inf)
    user, pair = min(least[2], INSERT + least[3]), min(least[3], INSERT + least[2])
    return min(least[0], INSERT + user), min(least[1], INSERT + user), user, pair


def cheapest_edits(initials: str, faults: str) -> tuple[int, str, str, list[int | None]]:
    """The cheapest repair: its cost, one letter for each edit, and the role and turn behind each.

    Letters are K(eep), R(elabel), D(elete) and I(nsert); of equally cheap repairs the one whose
    letters sort first is taken. ``initials`` are the first letters of the turns' roles, ``faults``
    one of ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) or ``-`` for each turn.
    Roles are given as first letters, ``-`` for deleted turns; inserted turns are None.
    """
    count = len(initials)
    step = isqrt(count) + 1
    costs, checkpoints = _AT_END, {count: _AT_END}
    for at in range(count - 1, -1, -1):
        costs = _costs_before(initials[at], faults[at], costs)
        if at % step == 0:
            checkpoints[at] = costs
    letters, roles, turns, state = [], [], [], 0
    total = costs[0]

    def add(letter: str, role: str, turn: int | None) -> None:
        letters.append(letter), roles.append(role), turns.append(turn)

    for start in range(0, count, step):
        end = min(start + step, count)
        stretch = [checkpoints[end]]
        for at in range(end - 1, start - 1, -1):
            stretch.append(_costs_before(initials[at], faults[at], stretch[-1]))
        for at in range(start, end):
            before, after = stretch[end - at], stretch[end - at - 1]
            extra = UNFINISHED if faults[at] == "t" else 0
            while before[state] != DELETE + after[state] and before[state] == INSERT + before[_NEXT[state]]:
                add("I", _DUE[state], None)
                state = _NEXT[state]
            if before[state] == DELETE + after[state]:
                add("D", "-", at)
            elif (kept := _KEPT.get(initials[at], {}).get(state)) and before[state] == extra + after[kept]:
                add("K", initials[at], at)
                state = kept
            else:
                add("R", _DUE[state], at)
                state = _NEXT[state]
    while _AT_END[state]:
        add("I", _DUE[state], None)
        state = _NEXT[state]
    return total, "".join(letters), "".join(roles), turns


def turns_with_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its place ``at`` in the order of all, the first letter of its role and its first fault.

    Conversations are ordered by turn number (nulls first), then by role and text. Faults are
    b(lank), d(uplicate: same role and text as an earlier turn), t(runcated: the last character that
    isn't white space is none of . ! ?), or ``-``. Null roles and texts count as empty.
    """
    known = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    placed = materialise(known.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id())
                         .withColumn("digest", F.sha2("text", 256)))
    same = ["conv_id", "role", "digest"]
    first = placed.groupBy(*same).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    return placed.join(first.drop("times"), same, "left").select(
        *known.columns, "at", F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1)))
        .otherwise("o").alias("initial"),
        F.when(last == "", "b").when(F.col("at") > F.col("first"), "d")
        .when(~last.isin(".", "!", "?"), "t").otherwise("-").alias("fault"))


def _joined(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key with the strings and places of its rows run together in order."""
    listed = F.array_sort(F.collect_list(F.struct(order, "initial", "fault", "ats")))
    return rows.groupBy(*keys).agg(listed.alias("rows")).select(
        *keys, F.array_join("rows.initial", "").alias("initial"), F.array_join("rows.fault", "").alias("fault"),
        F.flatten("rows.ats").alias("ats"))


def cheapest_repairs(placed: DataFrame) -> DataFrame:
    """(conv_id, initial, fault, ats, repair): the cheapest edits of each conversation.

    Conversations are put together from stretches of at most 4,096 turns, so a very long one is
    first gathered by many tasks. What is gathered of each turn is two letters and its place.
    """
    @F.pandas_udf("cost long, audit string, illegal long, roles string, turns array<int>")
    def repair(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        rows = []
        for letters, found in zip(initials, faults):
            cost, audit, roles, turns = cheapest_edits(letters, found)
            illegal = sum(a + b not in _LEGAL for a, b in zip(letters, letters[1:]))
            rows.append((cost, audit, illegal, roles, turns))
        return pd.DataFrame(rows, columns=["cost", "audit", "illegal", "roles", "turns"])

    stretches = _joined(placed.select("conv_id", "at", "initial", "fault", F.array("at").alias("ats"),
                                      F.shiftright("at", 12).alias("stretch")), ["conv_id", "stretch"], "at")
    return materialise(_joined(stretches, ["conv_id"], "stretch").withColumn("repair", repair("initial", "fault")))


def repaired_turns(placed: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns of every conversation after its repair."""
    edits = repairs.select("conv_id", "ats", F.posexplode(F.arrays_zip(
        F.split("repair.audit", "").alias("edit"), F.split("repair.roles", "").alias("initial"),
        F.col("repair.turns").alias("turn"))).alias("place", "made")).select(
        "conv_id", "place", "made.edit", "made.initial", F.get("ats", F.col("made.turn")).alias("at"))
    names = F.when(F.col("initial") == "a", "assistant").otherwise("user")
    inserted = edits.where("edit = 'I'").select("conv_id", "place", "edit", names.alias("role"), F.lit("").alias("text"))
    return edits.where("edit IN ('K', 'R')").join(placed.select("at", "role", "text"), "at").select(
        "conv_id", "place", "edit", F.when(F.col("edit") == "R", names).otherwise(F.col("role")).alias("role"),
        "text").unionByName(inserted)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation, and the cheapest repair.

    Counts skipped turn numbers (``gaps``), turns whose first fault is blank, duplicate or
    truncated, and neighbouring roles that may not follow each other (``illegal``). ``cost`` and
    ``audit`` describe the repair, ``repaired_sha256`` is the digest of the repaired turns, each
    as role:text, one to a line. Ids of ``conversations`` without any turn get zeros, an empty
    audit and the digest of nothing. Extra columns are ignored; an empty table gives an empty report.
    """
    placed = materialise(turns_with_faults(turns))
    repairs = cheapest_repairs(placed)
    gaps = placed.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    lines = F.array_sort(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))))
    digests = repaired_turns(placed, repairs).groupBy("conv_id").agg(
        F.sha2(F.array_join(lines["line"], "\n"), 256).alias("repaired_sha256"))
    ids = (conversations or placed).select("conv_id").distinct()
    found = ids
    for part in (gaps, repairs.select("conv_id", "fault", "repair"), digests):
        found = found.join(part.withColumnRenamed("conv_id", "_id"), F.expr("conv_id <=> _id"), "left").drop("_id")
    count = lambda letter: F.coalesce(F.length(F.regexp_replace("fault", f"[^{letter}]", "")).cast("long"), F.lit(0))
    return found.select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), count("b").alias("blank"),
                        count("d").alias("duplicate"), count("t").alias("truncated"),
                        F.coalesce("repair.illegal", F.lit(0)).alias("illegal"),
                        F.coalesce("repair.cost", F.lit(0)).alias("cost"), F.coalesce("repair.audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
