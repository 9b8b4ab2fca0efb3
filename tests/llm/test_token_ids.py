"""Files of token ids: exact round trips, and the same ids as from whole texts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm import id_coder, token_ids

DEFINITION = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
TOKENIZER = Tokenizer.from_str(DEFINITION)


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("count", [1, 2049, 9000])
@pytest.mark.parametrize("different", [1, 40, 200_000])
def test_coded_ids_come_back(count, different):
    ids = np.random.default_rng(count).integers(0, different, count).astype(np.uint32)
    ids[count // 2 :] = ids[: count - count // 2]
    coded, sums, shares = id_coder.encode(ids)
    assert np.array_equal(id_coder.decode(coded, sums, *shares, count), ids)


def test_repeating_ids_take_little_room():
    ids = np.tile(np.arange(50, dtype=np.uint32), 1000)
    assert sum(map(len, id_coder.encode(ids)[0])) < len(ids) / 10


def test_damaged_block_is_noticed():
    ids = np.random.default_rng(1).integers(0, 99, 5000).astype(np.uint32)
    coded, sums, shares = id_coder.encode(ids)
    coded[1] = coded[1][:40] + bytes([coded[1][40] ^ 1]) + coded[1][41:]
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode(coded, sums, *shares, len(ids))


def test_cut_texts_have_the_ids_of_whole_ones():
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", " ", " ", "　", "\x85", "a", "don't", "'ll", "Éa", "ß.", "日本", "12", "...", "<|endoftext|>", "\U0001F600", "́", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)] + [None, "", " ", "a ", " a"]
    ids, begins = token_ids.tokenize(pa.array(texts), DEFINITION)
    assert [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)] == [ids_of(t) for t in texts]


def check(spark, scratch, rows, kind):
    token_ids.write(spark.createDataFrame(rows, f"doc_id {kind}, text string, start long, `a.b` int"), DEFINITION, f"{scratch}/ids")
    got = token_ids.read(spark, f"{scratch}/ids", kind).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    texts, start = {}, 0
    for r in rows:
        texts.setdefault(r[0], []).append(ids_of(r[1]) + [0])
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (start, len(ids))
        texts[r.doc_id].remove(ids)
        start += len(ids)


def test_files_come_back_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_ids, "SMALLEST_FILE", 2000)
    rng = random.Random(3)
    words = ["line\n", "feed \r\n", "word ", "Größe ", "\x00", "日本 "]
    rows = [(n, "".join(rng.choices(words, k=rng.randint(0, 200))), n, 0) for n in rng.sample(range(-50, 5000), 60)]
    check(spark, scratch, rows + [(None, None, 1, 1), (None, "", 1, 1), rows[0]], "long")


def test_text_ids_and_very_long_text(spark, scratch):
    check(spark, scratch, [("é", "no space " * 300_000, 0, 0), ("b", "x" * 100_000, 0, 0), ("", None, 0, 0)], "string")


def test_empty_table(spark, scratch):
    check(spark, scratch, [], "long")
