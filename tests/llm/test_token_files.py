"""Token files read back against direct use of the tokenizer."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shopframe.llm import token_files
from shopframe.session import new_run_dir

from tests.llm.conftest import prose


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_the_tokenizer_ids(spark, documents, odd_texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*odd_texts, (7, "It's  CAFÉ, café... é! a　b <|endoftext|> 12,5\r\nΣΑΣ"), *((100 + i, " ".join(prose(i, 50)).title()) for i in range(40))]
    folder = f"{new_run_dir(spark, 'token-test')}/files"
    token_files.write_token_files(documents(texts), folder, path, end_id=1)
    rows = token_files.read_token_files(spark, folder).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((i or 0, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in texts)
    assert sorted((r.doc_id or 0, r.ids) for r in rows) == want
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    column = pq.ParquetFile(f"{folder}/{part}").metadata.row_group(0).column(4)
    assert column.path_in_schema.startswith("ids") and column.has_column_index and any("DICT" in e for e in column.encodings)


def test_checksums(spark, documents):
    for row in token_files.tokenize_documents(documents({1: "the cat", 2: None})).collect():
        ids = [1] if row.doc_id == 2 else Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode("the cat").ids + [1]
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    assert token_files.tokenize_documents(documents([])).count() == 0
