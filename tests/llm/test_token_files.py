"""Token files: exact round trips through the coder and the files, and the tokenizer library's own ids."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsus.llm import token_files
from lapsus.llm.range_coder import Frequencies, decode, encode
from lapsus.sources.tables import new_work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 70_000])
def test_coder_round_trip(n):
    symbols = np.minimum(np.random.default_rng(n).zipf(1.3, n), 40_000)
    table = Frequencies.of(np.bincount(symbols, minlength=1))
    assert decode(encode(symbols, table), n, table).tolist() == symbols.tolist()


def test_coder_nears_the_entropy():
    symbols = np.random.default_rng(1).choice(4, 100_000, p=[0.7, 0.2, 0.09, 0.01])
    counts = np.bincount(symbols)
    bits = -(counts * np.log2(counts / counts.sum())).sum()
    assert len(encode(symbols, Frequencies.of(counts))) < bits / 8 * 1.01 + 3000


def test_word_parts_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    r = random.Random(5)
    bits = [*"abcXYZHJİKẖß'.,!?<|>-_  \t\n\x0b\x01\x1c09̱̇é» 日😀≠Σ", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'LL"]
    texts = ["".join(r.choices(bits, k=r.randint(0, 30))) for _ in range(3000)] + ["", None]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        words = token_files.WordTokenizer(file.read())
    for k in range(0, len(texts), 100):
        part = texts[k : k + 100]
        ((_, ids, n),) = words(pa.array(part, pa.string()))
        want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in part]
        assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == want


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of every length, repeated and null ids, and extra columns with clashing names."""
    r = random.Random(6)
    rows = [(i * 7 % 300, " ".join(r.choices("River stone, walk UNDER the light.".split(), k=r.randint(0, 80))), "s", 1) for i in range(300)]
    rows += [(900, "word " * 300_000, "s", 1), (901, None, None, None), (902, "", "s", 1), (None, "no id", "s", 1), (5, "again", "s", 1), (5, "again", "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(5)


def test_files_give_back_all_ids_in_order(spark, docs):
    from tokenizers import Tokenizer

    path = new_work_dir(spark, "test_token_files")
    token_files.write_tokens(token_files.tokenize(docs, TOKENIZER), path)
    read = sorted(token_files.read_tokens(spark, path).collect(), key=lambda x: x.start)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [(x.doc_id, np.array([*tokenizer.encode(x.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for x in docs.collect()]
    assert [(x.doc_id, bytes(x.ids)) for x in read] == sorted(want, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    assert [x.start for x in read] == np.cumsum([0, *(len(x.ids) // 4 for x in read[:-1])]).tolist()


def test_damaged_block_is_noticed(spark, docs):
    path, damaged = new_work_dir(spark, "test_token_files"), new_work_dir(spark, "test_token_files")
    token_files.write_tokens(token_files.tokenize(docs.limit(20), TOKENIZER), path)
    blocks = spark.read.parquet(f"{path}/blocks")
    # Deliberately corrupted: one byte more than was written.
    blocks.withColumn("data", F.concat("data", F.lit(b"\x00"))).write.parquet(f"{damaged}/blocks")
    spark.read.parquet(f"{path}/frequencies").write.parquet(f"{damaged}/frequencies")
    with pytest.raises(Exception, match="is damaged"):
        token_files.read_tokens(spark, damaged).collect()


def test_no_documents(spark, docs):
    path = new_work_dir(spark, "test_token_files")
    token_files.write_tokens(token_files.tokenize(docs.where("false"), TOKENIZER), path)
    assert token_files.read_tokens(spark, path).count() == 0


def test_report_tells_length_and_checksum(spark, docs):
    folder = new_work_dir(spark, "test_token_files")
    docs.where("doc_id = 902 OR doc_id = 901").write.parquet(f"{folder}/documents.parquet")
    end = zlib.crc32(np.array([2], "<u4").tobytes())
    assert sorted(tuple(x) for x in token_files.token_file_report(spark, folder).collect()) == [(901, 0, 1, end), (902, 1, 1, end)]
