"""Every corpus operator on nulls, empty and long texts, repeated rows, empty tables and clashing columns."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm import decontamination, lines, mixing, passages, secret_scan, simhash, sketches, token_files, toxicity

TEXT = "the same words stand here again and again in a text that is long enough to count " * 4
ROWS = [(1, TEXT, "en", "a"), (1, TEXT, "en", "a"), (2, TEXT, None, None), (None, TEXT, "en", "a"), (3, None, "en", "b"),
        (4, "", "en", "b"), (None, None, None, None), (5, " \n\t ", "en", "b"), (6, "long " * 200_000, "en", "a"), (7, "é", "fr", "c")]
CLASHING = ["size", "fingerprint", "component_id", "rows", "copies", "share", "item_id", "text_hash", "toxic", "position"]


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return docs.withColumns({name: F.lit("x") for name in CLASHING})


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, TEXT[:83]), (None, None), (2, "")], "item_id long, text string")


REPORTS = [simhash.near_duplicate_groups, secret_scan.find_secrets, lines.drop_repeated_lines,
           passages.repeated_passages, token_files.tokenise]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_one_result_for_each_row(odd, report):
    assert report(odd).count() == len(ROWS)
    assert report(odd.limit(0)).count() == 0


def test_next_of_odd_rows(odd):
    docs = odd.withColumn("text", F.coalesce("text", F.lit("")))
    assert sketches.with_next_document(docs, docs.select("doc_id"), ["text"]).where("next_text IS NOT NULL").count() == len(ROWS)
    assert sketches.with_next_document(docs.limit(0), docs.select("doc_id").limit(0), ["text"]).count() == 0


def test_filters_keep_columns_and_clean_rows(spark, odd, benchmark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    for keep, left in ((lambda docs: toxicity.drop_toxic(docs, labels), len(ROWS)),
                       (simhash.keep_one_per_group, 4),
                       (lambda docs: decontamination.drop_contaminated(docs, benchmark), len(ROWS) - 4),
                       (mixing.mix_documents, None)):
        kept = keep(odd)
        assert kept.columns == odd.columns
        assert left is None or kept.count() == left
        assert keep(odd.limit(0)).count() == 0
