"""Grammar-compressed token files: exact round trips and random access."""

import io
import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from meteolake.llm.token_files import LEAST_COUNT, Shard, compress, expand, read_token_files, write_shard, write_token_files

from .rows import prose

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_random_access():
    pick = random.Random(1)
    documents = [np.array([*pick.choices(range(3, 40), k=pick.choice((0, 1, 50, 900))), 2], np.uint32) for _ in range(60)]
    documents += [np.array([7] * 999 + [2], np.uint32), np.array([7, 7, 7, 2], np.uint32)]
    file = io.BytesIO()
    write_shard(file, [None, *range(1, len(documents))], documents, 50)
    flat = np.concatenate(documents)
    assert len(file.getvalue()) < 4 * len(flat)
    file.seek(0)
    shard = Shard(file)
    assert len(shard.rules) and shard.ends[-1] == len(flat)
    for _ in range(200):
        a, b = sorted(pick.choices(range(len(flat) + 1), k=2))
        assert (shard.ids(a, b) == flat[a:b]).all()


def test_no_frequent_pair_remains():
    pick = random.Random(2)
    passage = pick.choices(range(3, 60_000), k=500)
    ids = np.array([i for _ in range(40) for i in (*passage, pick.randrange(3, 60_000), 2)], np.uint32)
    rules, lengths, symbols = compress(ids, 60_000)
    pairs = Counter((a, b) for a, b in zip(symbols.tolist(), symbols[1:].tolist()) if 2 not in (a, b))
    assert max(pairs.values()) < LEAST_COUNT and lengths.max() == 500
    assert (expand(symbols, rules, 60_000) == ids).all()


def test_symbols_beyond_two_bytes():
    pick = random.Random(3)
    documents = [np.array([*pick.choices(range(3, 200_000), k=k), 2], np.uint32) for k in (0, 7, 900)]
    file = io.BytesIO()
    write_shard(file, [1, 2, 3], documents, 200_000)
    assert len(file.getvalue()) < 3 * sum(map(len, documents))
    file.seek(0)
    assert (Shard(file).ids(0, 910) == np.concatenate(documents)).all()


def test_round_trip_through_files(spark, tmp_path):
    texts = {9: prose(1, 300), 4: "", 5: None, 7: "<|endoftext|> é🙂", 1: prose(1, 300), None: "no id"}
    docs = spark.createDataFrame([*texts.items(), (4, "twice")], "doc_id long, text string")
    rows = sorted(read_token_files(write_token_files(docs, f"file://{tmp_path}", DEFINITION)).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 4, 4, 5, 7, 9]
    library = Tokenizer.from_file(DEFINITION)
    library.encode_special_tokens = True
    start = 0
    for row, text in zip(rows, ["no id", texts[1], "", "twice", "", texts[7], texts[9]], strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert row["start"] == start and np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert read_token_files(write_token_files(docs.limit(0), f"file://{tmp_path}", DEFINITION)).count() == 0
