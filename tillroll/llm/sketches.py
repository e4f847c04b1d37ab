"""Document fingerprints as bottom-k sketches of word-shingle hashes.

A sketch holds the ``k`` smallest distinct hashes of a text's shingles. Sketches of parts
merge into the sketch of the whole, and two sketches estimate how much of their texts'
shingles is shared, how much of one lies in the other, and how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import computed_once, read_table, shingle_hashes, words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def with_sketch(df: DataFrame, text: Column, name: str, k: int = SKETCH_SIZE,
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the sketch of a text: an ascending array of at most ``k`` hashes.

    A text with fewer words than a shingle counts as one shingle; a text without words,
    or a null, has an empty sketch.
    """
    split = computed_once(df, "_words", words(text))
    lowest = F.slice(F.sort_array(F.array_distinct(shingle_hashes("_words", shingle_words))), 1, k)
    return computed_once(split, name, lowest).drop("_words")


def merge_sketches(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(first, second)), 1, k)


def resemblance(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated shared shingles over all shingles of both texts; two empty sketches resemble fully."""
    merged = merge_sketches(first, second, k)
    shared = F.array_intersect(F.array_intersect(merged, first), second)
    return F.when(F.size(merged) == 0, 1.0).otherwise(F.size(shared) / F.size(merged))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reach = (F.element_at(sketch, -1).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / reach)


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has as well."""
    union = distinct_shingles(merge_sketches(part, whole, k), k)
    shared = resemblance(part, whole, k) * union
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(part, k)))


def hex_sketch(sketch: Column) -> Column:
    """The sketch as text, 16 hex digits for each hash."""
    return F.array_join(F.transform(sketch, lambda value: F.lower(F.lpad(F.hex(value), 16, "0"))), "")


def _block_starts(ids: DataFrame, count: int, samples: int = 20) -> list[int]:
    """Ids that cut the documents into some four blocks a shuffle partition, from a sample of ids.

    As in a range partitioning, what comes to the driver grows with the number of
    partitions, not with the documents.
    """
    blocks = 4 * int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = max(1, count // (blocks * samples))
    sampled = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).distinct()
    found = sorted(row.doc_id for row in sampled.collect() if row.doc_id is not None)
    return found[::max(1, len(found) // blocks)]


def with_next_document(docs: DataFrame, ids: DataFrame, carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document with the next higher doc_id; the first follows the last.

    ``ids`` holds the doc_id of every row of ``docs``. It is read apart, so that columns
    computed for ``docs`` are not computed again to place the blocks. Rows without a
    doc_id stand at the end, rows of equal id in order of their text's hash. Documents are
    dealt out in blocks of ids, and the first document of each block is also sent to the
    block before it.
    """
    count, lowest = ids.agg(F.count(F.lit(1)), F.min("doc_id")).first()
    starts = _block_starts(ids, count)
    bounds = F.array(*map(F.lit, starts)).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(max(1, len(starts)).bit_length()))])
    # Binary search for the number of starts up to the id.
    block = F.when(F.col("doc_id").isNull(), len(starts)).otherwise(F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col("doc_id"), at + step)
        .otherwise(at)))
    placed = docs.withColumn("_block", block)
    is_start = (F.col("_block") > 0) & (F.get(bounds, F.col("_block") - 1) == F.col("doc_id"))
    copy = lambda where, role: F.struct(where.cast("int").alias("block"), F.lit(role).alias("role"))
    places = F.filter(F.array(
        copy(F.col("_block"), 0),
        F.when(is_start, copy(F.col("_block") - 1, 1)),
        F.when(F.col("doc_id").eqNullSafe(F.lit(lowest)), copy(F.lit(len(starts)), 2))), lambda place: place.isNotNull())
    sent = (placed.withColumn("_place", F.explode(places))
            .select(*docs.columns, F.col("_place.block").alias("_block"), F.col("_place.role").alias("_role")))
    order = Window.partitionBy("_block").orderBy(
        F.col("_role") == 2, F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "_role")
    return (sent.withColumns({f"next_{name}": F.lead(name).over(order) for name in carried})
            .where(F.col("_role") == 0).drop("_block", "_role"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter is another document's start.

    ``near_edited`` and ``near_next`` compare a document with that copy and with the next document,
    ``n_shingles`` estimates its distinct shingles and ``within_edited`` the share of them in the copy.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_document(with_sketch(docs, F.col("text"), "sketch"), docs.select("doc_id"), ["text", "sketch"])
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = computed_once(rows, "edited", edited)
    rows = (rows.select("doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        "edited", "sketch", "next_sketch"))
    rows = with_sketch(rows, F.col("edited"), "edited_sketch")
    return rows.select("doc_id", "n_chars", "edited_sha256", hex_sketch(F.col("sketch")).alias("fingerprint"),
                       hex_sketch(F.col("edited_sketch")).alias("edited_fingerprint"),
                       resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
                       distinct_shingles(F.col("sketch")).alias("n_shingles"),
                       containment(F.col("sketch"), F.col("edited_sketch")).alias("within_edited"))
