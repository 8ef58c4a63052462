"""Exact round trips of token files, and damage that is noticed."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus_samples import ODD_TEXTS, documents, words
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shipflow.llm import range_coder, token_files
from shipflow.llm.token_files import batch_tokenizer, read_tokens, token_digests, tokenized, tokenizer, write_tokens


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def round_trip(blocks):
    stored = range_coder.frequencies(np.concatenate([np.zeros(0, np.int64), *blocks]))
    coded = range_coder.encode(blocks, range_coder.Frequencies(stored))
    found = range_coder.decode(coded, [len(b) for b in blocks], range_coder.Frequencies(stored))
    assert [b.tolist() for b in found] == [b.tolist() for b in blocks]
    return len(stored) + sum(map(len, coded))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 9), st.integers(0, range_coder.MAX_ID)), max_size=60), max_size=12))
def test_coder_round_trip(blocks):
    round_trip([np.array(b, np.int64) for b in blocks])


def test_many_blocks_and_ids():
    rng = np.random.default_rng(1)
    round_trip([rng.integers(0, 60_000, n) for n in rng.integers(0, 90, 3000)])
    round_trip([np.minimum(rng.zipf(1.2, 1024), range_coder.MAX_ID) for _ in range(50)])
    every = rng.permutation(range_coder.MAX_ID + 1)
    round_trip([*every[:1 << 20].reshape(-1, 2048), np.zeros(3000, np.int64), *every[1 << 20:].reshape(-1, 2048)])


def test_predictable_ids_take_little_space():
    assert round_trip([np.arange(1000) % 3 + 40_000]) < 250


def test_smaller_than_general_compression(definition):
    """Made-up words, of which some are much more frequent than others."""
    rng = np.random.default_rng(2)
    known = words(1, 3000).split()
    ids = tokenizer(definition)(" ".join(known[i] for i in np.minimum(rng.zipf(1.3, 60_000), 2999)))
    blocks = [ids[i:i + 1024] for i in range(0, len(ids), 1024)]
    assert round_trip(blocks) < 0.9 * sum(len(zlib.compress(b.astype("<u2").tobytes())) for b in blocks)


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t\r\x0b\x1c\x1f\x85\xa0'_-.,as1²éß÷sdlt"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_ids_of_pieces_are_those_of_the_text(definition, text):
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    assert tokenizer(definition)(text).tolist() == whole.encode(text, add_special_tokens=False).ids


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t\xa0\u2003\u3000'.,as1é漢ộ«“"), max_size=12), max_size=6), st.integers(0, 2))
def test_pieces_are_cut_where_the_tokenizer_cuts(texts, skipped):
    cut = lambda text: [part for part, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
    pieces, bounds = token_files._pieces(pa.array(texts, pa.string())[skipped:])
    found = [sum(map(cut, pieces[a:b].to_pylist()), []) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert found == [cut(text) for text in texts[skipped:]]


def test_ids_of_texts_encoded_together(definition):
    whole, texts = Tokenizer.from_str(definition), ["", "one two", " ", "two, one ", "", "one\n\n", "\n«deux» é", ""]
    ids, bounds = batch_tokenizer(definition)(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_word_is_one_piece_whatever_follows_it():
    """Words with each mark that may follow them would be many more pieces to merge."""
    pieces, bounds = token_files._pieces(pa.array(["a word, a word. A word", "", "(word)\n\nword  élan élan"]))
    assert pieces.to_pylist() == ["a", " word", ",", " a", " word", ".", " A", " word",
                                  "(word", ")", "\n", "\n", "word", " ", " élan", " élan"]
    assert bounds.tolist() == [0, 8, 8, 16]


def test_forgotten_pieces_are_merged_again(definition, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 2000)
    batch_tokenizer.cache_clear()
    encode, whole = batch_tokenizer(definition), Tokenizer.from_str(definition)
    for seed in [1, 2, 3, 1, 2, 3]:
        assert encode(pa.array([words(seed, 90)]))[0].tolist() == whole.encode(words(seed, 90), add_special_tokens=False).ids


def test_portions_keep_all_documents_in_order(monkeypatch):
    monkeypatch.setattr(token_files, "PORTION", 10)
    texts = ["abc", None, "d" * 25, "", "e", "fgh", "ijklmn", "o" * 10, None]
    rows = pa.table({"doc_id": range(9), "text": texts})
    for size in (1, 2, 4, 9):
        found = list(token_files._portions(iter([*rows.to_batches(size), *rows[:0].to_batches()])))
        assert sum((ids for ids, _ in found), []) == list(range(9))
        assert sum((t.to_pylist() for _, t in found), []) == [t or "" for t in texts]
        assert 3 < len(found) < 9


def test_files_hold_all_documents_in_order(spark, scratch, definition):
    texts = [words(i, 300) for i in range(40)] + ODD_TEXTS + ["<|endoftext|> is ordinary here"]
    encode = tokenizer(definition)
    docs = documents(spark, texts).repartition(5)
    write_tokens(docs, definition, f"{scratch}/tokens")
    ids = {r.doc_id: r.ids for r in read_tokens(spark, f"{scratch}/tokens").collect()}
    assert ids == {i + 1: [*encode(t or "").tolist(), 0] for i, t in enumerate(texts)}
    start = 0
    for r in sorted(token_digests(spark, f"{scratch}/tokens").collect(), key=lambda r: r.doc_id):
        data = np.array(ids[r.doc_id], "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), zlib.crc32(data))
        start += r.n_tokens


def test_damage_is_an_error(spark, scratch, definition):
    write_tokens(documents(spark, [words(1, 200)]), definition, f"{scratch}/good")
    bad = F.transform("blocks", lambda b: b.withField("data", F.concat(F.unhex(F.lit("00ff")), F.substring(b["data"], 3, 1 << 30))))
    spark.read.parquet(f"{scratch}/good").withColumn("blocks", bad).write.parquet(f"{scratch}/bad")
    with pytest.raises(PySparkException, match="damaged"):
        read_tokens(spark, f"{scratch}/bad").collect()


def test_no_documents(spark):
    assert tokenized(documents(spark, ["a"]).limit(0)).collect() == []
