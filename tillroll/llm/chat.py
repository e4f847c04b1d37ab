"""Turn raw chat transcripts into turns with roles, by a hidden Markov model.

Each line of a transcript comes from a speaker who either starts a turn or goes on. What
is seen of a line is a speaker marker, if it has one, its length, its ending and whether a
blank line stands before it. The Viterbi path through the transcript gives the most
likely speaker of every line, also where markers are missing, and the turns are written in
one canonical form.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import computed_once

ROLES = ["system", "user", "assistant"]
# What writers put before a speaker's text; the first group that matches names the role.
MARKERS = {
    "system": r"(?i)^[\s#*<\[|]*(?:system|instructions?)(?:[*>\]|]+:?|\s*:|\s*$)",
    "user": r"(?i)^[\s#*<\[|]*(?:user|human|customer|question|you|q)(?:[*>\]|]+:?|\s*:|\s*$)",
    "assistant": r"(?i)^[\s#*<\[|]*(?:assistant|ai|bot|agent|answer|a)(?:[*>\]|]+:?|\s*:|\s*$)",
}
SIGNS = 4 * 4 * 2 * 2


def line_sign(line: Column, blank_before: Column) -> Column:
    """What is seen of a line, as a number below ``SIGNS``."""
    marker = F.lit(0)
    for number, role in enumerate(ROLES, 1):
        marker = F.when(line.rlike(MARKERS[role]), number).otherwise(marker)
    length = F.length(line)
    size = F.when(length < 40, 0).when(length < 120, 1).when(length < 400, 2).otherwise(3)
    return ((marker * 4 + size) * 2 + line.rlike(r"\?\s*$").cast("int")) * 2 + blank_before.cast("int")


@dataclass
class SpeakerModel:
    """Log probabilities of states; state 2r starts a turn of role r, state 2r + 1 continues it."""

    start: np.ndarray
    move: np.ndarray
    show: np.ndarray

    def path(self, signs: list[int]) -> list[int]:
        """The most likely states behind the signs of a transcript's lines."""
        if not len(signs):
            return []
        best, back = self.start + self.show[:, signs[0]], np.zeros((len(signs), len(self.start)), np.int8)
        for at in range(1, len(signs)):
            reached = best[:, None] + self.move
            back[at] = reached.argmax(axis=0)
            best = reached.max(axis=0) + self.show[:, signs[at]]
        states = [int(best.argmax())]
        for at in range(len(signs) - 1, 0, -1):
            states.append(int(back[at, states[-1]]))
        return states[::-1]


def fit_speakers(labelled: DataFrame) -> SpeakerModel:
    """Count states, moves and signs over all lines of (text, roles, starts).

    ``roles`` and ``starts`` tell for each line of ``text`` who says it and whether a turn
    starts there. Only the counts come to the driver. Rows with other roles are left out.
    """
    states = 2 * len(ROLES)
    known = labelled.where(F.forall("roles", lambda role: role.isin(ROLES)) & (F.size("roles") > 0))
    state = F.zip_with("roles", "starts", lambda role, start: (
        F.array_position(F.array(*map(F.lit, ROLES)), role).cast("int") * 2 - 2 + (~start).cast("int")))
    rows = computed_once(computed_once(known, "lines", F.split("text", "\n")), "states", state)
    before = F.concat(F.array(F.lit(-1)), F.slice("states", 1, F.size("states") - 1))
    seen = rows.select(F.explode(F.arrays_zip(before.alias("before"), F.col("states").alias("state"),
                                              signs("lines").alias("sign"))).alias("line"))
    counts = seen.groupBy("line").agg(F.count(F.lit(1)).alias("n")).select("line.*", "n").collect()
    start, move, show = np.full(states, 0.1), np.full((states, states), 0.01), np.full((states, SIGNS), 0.1)
    for role in range(len(ROLES)):  # a turn is only continued by its own speaker
        move[:, 2 * role + 1] = 1e-9
        move[2 * role:2 * role + 2, 2 * role + 1] = 0.01
    for before_state, now, sign, n in counts:
        if before_state is not None and before_state >= 0:
            move[before_state, now] += n
        else:
            start[now] += n
        show[now, sign] += n
    return SpeakerModel(*(np.log(table / table.sum(axis=-1, keepdims=True)) for table in (start, move, show)))


def signs(lines: str) -> Column:
    """The signs of all lines of an array column made by ``computed_once``."""
    return F.transform(lines, lambda line, at: line_sign(line, (at > 0) & (F.trim(F.get(F.col(lines), at - 1)) == "")))


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Add ``roles`` (of each line), ``starts`` and ``chat`` to ``transcripts`` (text, ...).

    ``chat`` is the transcript in canonical form: each turn is ``<|role|>``, a line feed and
    its lines without markers. A null or empty text has no lines and an empty chat.
    """
    @F.pandas_udf("array<int>")
    def speakers(seen: pd.Series) -> pd.Series:
        return seen.map(model.path)

    text = F.coalesce("text", F.lit(""))
    rows = computed_once(transcripts, "_lines", F.when(text == "", F.array().cast("array<string>"))
                         .otherwise(F.split(text, "\n")))
    rows = computed_once(rows, "_states", speakers(signs("_lines")))
    names = F.array(*map(F.lit, ROLES))
    bare = lambda line: F.regexp_replace(line, "|".join(f"(?:{pattern})" for pattern in MARKERS.values()), "")
    written = F.zip_with("_lines", "_states", lambda line, state: F.when(
        state % 2 == 0, F.concat(F.lit("<|"), F.get(names, (state / 2).cast("int")), F.lit("|>\n"), F.ltrim(bare(line))))
        .otherwise(line))
    return rows.select(*transcripts.columns,
                       F.transform("_states", lambda state: F.get(names, (state / 2).cast("int"))).alias("roles"),
                       F.transform("_states", lambda state: state % 2 == 0).alias("starts"),
                       F.array_join(written, "\n").alias("chat"))
