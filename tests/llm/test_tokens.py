"""Token ids against the tokenizers library, and through files and back."""

import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm import bpe, token_files

ODD = ["", "aaa aaaa  aaaaa", "  x \n\n y\t\t", "don't we'll I'M", "<|endoftext|> hi<|endoftext|>", "日本語 ² Ⅷ ½", " " * 500, "\x00\x01", "a" * 3000]


def texts():
    draw = random.Random(1)
    return ODD + ["".join(draw.choice("ab \n'sé日1²!") for _ in range(100)) for _ in range(50)]


def test_round_trip_equals_the_library(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = [(i, t) for i, t in enumerate([*texts(), None])]
    coded = bpe.round_trip(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer).collect()
    for row in coded:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_token_files_give_positions_and_checksums(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = [(1000 - i, t) for i, t in enumerate([*texts(), None])]
    found = {r.doc_id: r for r in token_files.token_file_report(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer).collect()}
    start = 0
    for key, text in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[key]) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_very_long_white_space_and_documents_without_an_id_are_kept(spark, tokenizer):
    rows = [(None, "no id"), (0, "zero"), (None, None), (7, "a" + " " * 2_000_000 + "b")]
    found = token_files.token_file_report(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 0, 7]
    assert found[3].n_tokens == len(Tokenizer.from_file(tokenizer).encode(rows[3][1], add_special_tokens=False).ids) + 1


def test_empty_table(spark, tokenizer):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.token_file_report(none, tokenizer).count() == 0
    assert bpe.round_trip(none, tokenizer).count() == 0


def test_texts_are_encoded_in_groups_of_bounded_size():
    # Made up: 60 MB of text, more than a task should hold as token ids at once.
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 200_000] * 10})
    groups = [sum(b.column("text").nbytes for b in group) for group in bpe._groups(iter([batch] * 6), "text")]
    assert sum(groups) >= 60_000_000 and max(groups) < 16_000_000
