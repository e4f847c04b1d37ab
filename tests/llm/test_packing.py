"""Packing: nothing lost, nothing over capacity, and as full as can be."""

import os
import random
import zlib
from itertools import groupby

import numpy as np
import pytest

from tillroll.llm.packing import LocalSearch, best_fit, document_pieces, pack


@pytest.mark.parametrize("least, most", [(1, 1023), (300, 700), (1, 60)])
def test_packing_is_close_to_the_least_possible(least, most):
    draw = random.Random(2)
    lengths = [draw.randint(least, most) for _ in range(5000)]
    packed = LocalSearch(best_fit(lengths, 1024), 1024).run()
    assert sorted(length for one in packed for length in one) == sorted(lengths)
    assert max(map(sum, packed)) <= 1024
    least_possible = max(sum(lengths) / 1024, sum(length > 512 for length in lengths))
    assert len(packed) <= 1.02 * least_possible


def test_exchanges_empty_sequences():
    packed = LocalSearch([[6, 3], [5, 4], [2]], 10).run()  # a swap makes room for the last piece
    assert sorted(map(sum, packed)) == [10, 10]
    draw = random.Random(4)
    lengths = [draw.randint(250, 420) for _ in range(3000)]
    first = best_fit(lengths, 1024)
    before = len(first)
    assert len(LocalSearch(first, 1024).run()) < before


def test_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["word", "token", "É", "x7"]) for _ in range(draw.choice([0, 5, 50, 900, 4000])))
             for _ in range(60)] + [None, "", "a <|endoftext|> b", "one two", "one two"]
    docs = spark.createDataFrame([(at, text, "x") for at, text in enumerate(texts)],
                                 "doc_id long, text string, length string")
    rows = pack(document_pieces(docs, file).repartition(3), group_rows=40).collect()
    for doc_id, pieces in groupby(sorted(rows, key=lambda row: (row.doc_id, row.piece)), lambda row: row.doc_id):
        pieces = list(pieces)
        ids = np.frombuffer(b"".join(bytes(row.ids) for row in pieces), "<u2").tolist()
        assert ids == plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert [row.piece for row in pieces] == list(range(len(pieces)))
        assert [row.start for row in pieces] == [sum(other.length for other in pieces[:at]) for at in range(len(pieces))]
        assert all(row.length == 1024 for row in pieces[1:])
        assert all(row.ids_crc32 == zlib.crc32(np.frombuffer(row.ids, "<u2").astype("<u4").tobytes()) for row in pieces)
    for _, placed in groupby(sorted(rows, key=lambda row: (row.sequence_id, row.offset)), lambda row: row.sequence_id):
        end = 0
        for row in placed:
            assert row.offset == end
            end += row.length
        assert end <= 1024
    assert len({row.doc_id for row in rows}) == len(texts)
    assert pack(document_pieces(docs.limit(0), file)).count() == 0
