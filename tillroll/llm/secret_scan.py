"""Find secrets in texts, and link the parts of credentials that are weak on their own.

Assignments to secret-like names, access key identifiers and long hexadecimal runs are
always reported. Account names, loose random-looking tokens and endpoints are common in
harmless text, so they count as candidates only: a candidate is reported when the parts
that complete it stand within ``scope`` characters. Matches are cut from the text with
SQL functions; their positions are running sums of the lengths of matches and gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import materialise, read_table

# Patterns by kind, in the order in which spans of equal start are listed.
ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "account": (r"""(?i)(?:client_id|key_id|account|username|login|user)["']?\x20*[:=]\x20*["']?"""
                r"""[A-Za-z0-9+/_.@-]{3,}"""),
    "loose_secret": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])(?=[0-9A-Z+/]*[a-z])"
                     r"[A-Za-z0-9+/]{32,}+={0,2}(?![A-Za-z0-9+/=_-])"),
    "endpoint": (r"""(?i)https?://[^\s"'<>|,]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?"""
                 r"""[A-Za-z0-9.-]+(?::[0-9]{1,5})?"""),
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:3]
SHORTEST_VALUE = 6


def _matches(text: Column, kind: str) -> Column:
    """Matches of one kind: their number, the length of the gap before each, their own length."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    accepted = ((lambda match: F.length(F.regexp_extract(match, pattern, 2)) >= SHORTEST_VALUE)
                if kind == "assign" else lambda match: F.lit(True))
    pairs = F.zip_with(F.split(text, pattern), found, lambda gap, match: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"),
        F.length(match).alias("length"), accepted(match).alias("accepted")))
    return F.filter(pairs, lambda pair: pair["length"].isNotNull())


def _near(parts: DataFrame, role: Column, scope: int) -> DataFrame:
    """The first and last start of a role in each stretch of ``scope`` characters of a text."""
    return (parts.withColumn("role", role).where(F.col("role").isNotNull())
            .groupBy("row_id", "role", F.floor(F.col("start") / scope).alias("stretch"))
            .agg(F.min("start").alias("first"), F.max("start").alias("last")))


def link_parts(spans: DataFrame, scope: int) -> DataFrame:
    """The candidate spans whose complementary parts stand within ``scope`` characters.

    An account needs a secret, a loose secret needs an identifier, and an endpoint
    needs both. Each candidate meets at most three stretches of its text, in which all
    parts of a role are summed up by their first and last start: no pairs are formed.
    """
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    role = (F.when(name.isin("access", "account"), "identifier")
            .when(name.isin("assign", "loose_secret"), "secret"))
    near = _near(spans, role, scope).withColumnRenamed("row_id", "near_row")
    candidates = spans.where(F.col("kind") >= len(BASE_KINDS))
    stretch = F.floor(F.col("start") / scope)
    spread = candidates.withColumn("around", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    met = spread.join(near, (F.col("row_id") == F.col("near_row")) & (F.col("around") == F.col("stretch"))
                      & (F.col("last") >= F.col("start") - scope) & (F.col("first") <= F.col("start") + scope))
    has = lambda wanted: F.max(F.col("role") == wanted)
    linked = met.groupBy("row_id", "kind", "start", "end").agg(
        has("identifier").alias("identifier"), has("secret").alias("secret"))
    needed = (F.when(name == "account", F.col("secret"))
              .when(name == "loose_secret", F.col("identifier"))
              .otherwise(F.col("identifier") & F.col("secret")))
    return linked.where(needed).select("row_id", "kind", "start", "end")


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...): doc_id and its ``spans``.

    ``spans`` is an array of (start, kind, end) in order, in code points, end exclusive;
    ``kind`` is a position in ``KINDS``. A null or empty text has no spans. Repeated
    rows and rows without a doc_id are reported like any other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialise(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id",
                                   F.concat(*[_matches(text, kind) for kind in KINDS]).alias("matches")))
    before = Window.partitionBy("row_id", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    through = F.sum(F.col("gap") + F.col("length")).over(before)
    spans = materialise(
        rows.select("row_id", F.posexplode("matches").alias("at", "match")).select("row_id", "at", "match.*")
        .withColumn("end", through).where("accepted")
        .select("row_id", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))
    reported = spans.where(F.col("kind") < len(BASE_KINDS)).unionByName(link_parts(spans, scope))
    listed = (reported.groupBy("row_id")
              .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    none = F.array().cast(listed.schema["spans"].dataType)
    return (rows.select("row_id", "doc_id").join(listed, "row_id", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans as kind:start:end."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"] < len(BASE_KINDS))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.element_at(names, span["kind"] + 1), span["start"], span["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
