"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts and questions are turned into templates: punctuation after words goes, numbers, names
and units become typed placeholders, letters are lower-cased. Names are also tried as they
are, as they can't be told from other words in texts of one case. Runs of template words are
hashed and joined; runs of placeholders alone say nothing and are left out. Runs that stand as
far from the document's start as from the question's, but for one shift, belong to one copy. A
document holds a question if one of its copies has at least ``min_share`` of the question's
runs and fills its placeholders consistently: a name, number or unit that the question repeats
stands for one value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import computed_once, materialise, read_table, words

# Punctuation after a word; what is left is the word as it counts when values are compared.
PUNCTUATION = r"(?<=[\p{L}\p{N}%€])[.,;:!?\"')]+(?![\p{L}\p{N}])"
# Replacements in order. None adds or removes white space, so word numbers stay the same.
TEMPLATE_RULES = [
    (r"[0-9]+(?:[.,:/][0-9]+)*", "#"),
    (r"(?i)(?<=#)(\x20?)(?:km|cm|mm|kg|mg|ml|lb|mph|miles?|metres?|meters?|hours?|minutes?|seconds?|days?"
     r"|years?|euros?|dollars?|cents?|percent|m|g|l|s|h|%|€|°C)(?![\p{L}\p{N}])", "$1~"),
]
# Whether a sentence starts with a name can't be told from one text, so any capitalised word may be one.
NAME = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+"


def template(text: Column) -> Column:
    """The text with placeholders for numbers and units, as many words as before."""
    for pattern, placeholder in TEMPLATE_RULES:
        text = F.regexp_replace(text, pattern, placeholder)
    return text


def with_templates(rows: DataFrame) -> DataFrame:
    """Add the words of each text as written, in lower case with placeholders, and also with names as such."""
    split = computed_once(rows.where(F.col("text").isNotNull()), "clean", F.regexp_replace("text", PUNCTUATION, ""))
    split = computed_once(split, "template", template(F.col("clean")))
    split = computed_once(split, "plain", words(F.lower("template")))
    return computed_once(split, "named", words(F.lower(F.regexp_replace("template", NAME, "@"))))


def _starts(size: int) -> Column:
    """The first word of each run of ``size`` words; texts with fewer words have no run."""
    return F.when(F.size("plain") >= size, F.sequence(F.lit(1), F.size("plain") - (size - 1)))


def document_windows(docs: DataFrame, size: int) -> DataFrame:
    """(doc, at, window, first, last): each run of ``size`` template words of each text.

    A run with capitalised words comes twice: with names as placeholders, and in lower
    case only, so that it also meets copies in other case.
    ``first`` and ``last`` are hashes of the run's outer words as written.
    """
    split = computed_once(with_templates(docs), "written", words(F.col("clean")))
    runs = F.transform(_starts(size), lambda at: F.struct(
        at.alias("at"), F.array_distinct(F.array(F.xxhash64(F.slice("named", at, size)),
                                                 F.xxhash64(F.slice("plain", at, size)))).alias("windows"),
        F.xxhash64(F.get("written", at - 1)).alias("first"),
        F.xxhash64(F.get("written", at + (size - 2))).alias("last")))
    return (split.select("doc", F.explode(runs).alias("run"))
            .select("doc", "run.at", F.explode("run.windows").alias("window"), "run.first", "run.last"))


def question_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item_id, item_at, window, item_first, item_last): the runs by which a question is found.

    The outer words are given only where they are names, numbers or units that the question
    repeats. Runs of placeholders alone are left out.
    """
    split = computed_once(with_templates(benchmark), "written", words(F.col("clean")))
    repeated = F.transform("written", lambda word, at: F.when(
        F.get("named", at).rlike("[@#~]") & (F.size(F.filter("written", lambda other: other == word)) > 1), F.xxhash64(word)))
    split = computed_once(split, "slots", repeated)
    telling = lambda run: F.when(F.exists(run, lambda word: ~word.rlike("^[@#~]+$")), F.xxhash64(run))
    runs = F.transform(_starts(size), lambda at: F.struct(
        at.alias("item_at"), F.array_distinct(F.array_compact(F.array(
            telling(F.slice("named", at, size)), telling(F.slice("plain", at, size))))).alias("windows"),
        F.get("slots", at - 1).alias("item_first"), F.get("slots", at + (size - 2)).alias("item_last")))
    return (split.select("item_id", F.explode(runs).alias("run"))
            .select("item_id", "run.item_at", F.explode("run.windows").alias("window"), "run.item_first", "run.item_last"))


def _candidates(docs: DataFrame, items: DataFrame, lengths: DataFrame, size: int, min_share: float) -> DataFrame:
    """(doc, item_id, runs): documents that have enough of a question's runs, wherever they stand."""
    hashes = F.flatten(F.transform(_starts(size), lambda at: F.array(
        F.xxhash64(F.slice("named", at, size)), F.xxhash64(F.slice("plain", at, size)))))
    met = (with_templates(docs).select("doc", F.explode(hashes).alias("window"))
           .join(items.select("window", "item_id", "item_at"), "window").select("doc", "item_id", "item_at"))
    return materialise(met.groupBy("doc", "item_id").agg(F.countDistinct("item_at").alias("found"))
                       .join(lengths, "item_id").where(F.col("found") / F.col("runs") >= min_share).drop("found"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 5,
                       min_share: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, item_id, share, consistency), one row per document and question it holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Null texts never match, nor do questions of fewer than ``window`` words or of
    placeholders alone. Repeated rows give one result, with the figures of the best copy. A copy
    may have words put in or left out; its runs are those nearest to its shift, at most a
    question's length away. Only the question windows and the documents found to hold enough of
    them may be broadcast, and only when their written table is below Spark's broadcast threshold.
    """
    items = materialise(question_windows(benchmark.select("item_id", "text").distinct(), window))
    lengths = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("runs"))
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")
    enough = _candidates(keyed, items, lengths, window, min_share)
    held = document_windows(keyed.join(enough.select("doc").distinct(), "doc", "left_semi"), window)
    hits = materialise(held.join(items, "window").join(enough, ["doc", "item_id"])
                       .withColumn("shift", F.col("at") - F.col("item_at"))
                       .withColumn("band", F.floor(F.col("shift") / F.col("runs"))))
    # A word put in or left out breaks a copy in two and costs it at least window - 1 runs, which
    # limits the breaks. So the longest piece of a copy has at least this many runs.
    piece = min_share * F.col("runs") / (1 + (1 - min_share) * F.col("runs") / max(1, window - 1))
    copies = (hits.groupBy("doc", "item_id", "runs", "band", F.col("shift").alias("copy"))
              .agg(F.countDistinct("item_at").alias("found")).where(F.col("found") >= piece - 1e-9)
              .select("doc", "item_id", "copy", F.explode(F.array(*[F.col("band") + n for n in (-1, 0, 1)])).alias("band")))
    distance = F.abs(F.col("shift") - F.col("copy"))
    nearest = (copies.join(hits, ["doc", "item_id", "band"]).where(distance <= F.col("runs"))
               .groupBy("doc", "item_id", "copy", "runs", "item_at")
               .agg(F.min_by(F.array(F.struct(F.lit(1).alias("run"), F.col("item_first").alias("asked"), F.col("first").alias("given")),
                                     F.struct(F.lit(0).alias("run"), F.col("item_last").alias("asked"), F.col("last").alias("given"))),
                             F.struct(distance, "shift")).alias("slots")))
    # The value that a repeated name, number or unit most often has in the copy, against all its uses.
    copy = ["doc", "item_id", "copy", "runs"]
    asked = F.col("asked").isNotNull()
    judged = (nearest.select(*copy, F.explode("slots").alias("slot"))
              .groupBy(*copy, "slot.asked", F.when(F.col("slot.asked").isNotNull(), F.col("slot.given")).alias("given"))
              .agg(F.count(F.lit(1)).alias("uses"), F.sum("slot.run").alias("found"))
              .groupBy(*copy, "asked").agg(F.max("uses").alias("agreeing"), F.sum("uses").alias("uses"), F.sum("found").alias("found"))
              .groupBy(*copy).agg((F.sum("found") / F.col("runs")).alias("share"), F.coalesce(
                  F.sum(F.when(asked, F.col("agreeing"))) / F.sum(F.when(asked, F.col("uses"))), F.lit(1.0)).alias("consistency")))
    return (judged.where((F.col("share") >= min_share) & (F.col("consistency") >= min_share))
            .groupBy("doc", "item_id").agg(F.max(F.struct("share", "consistency")).alias("best"))
            .select("doc.doc_id", "doc.text_hash", "item_id", "best.share", "best.consistency"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 5,
                      min_share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no question of ``benchmark``, columns unchanged."""
    found = materialise(find_contamination(docs, benchmark, window, min_share)
                        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"])
                     & (F.xxhash64(docs["text"]) == found["_hash"]), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark questions."""
    return (find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
            .drop("text_hash"))
