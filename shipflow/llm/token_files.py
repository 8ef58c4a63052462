"""Corpora as compressed token ids: write documents as coded blocks and read them back.

Documents are dealt out in ranges of ascending id, and each range becomes one
file.  A file's rows are groups of whole documents: their ids, their numbers of
token ids, and the token ids of all of them, cut into blocks.  Each block has a
checksum and is coded by itself, so damage stays within it and is found on
reading.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm import range_coder
from shipflow.session import fresh_dir
from shipflow.sources.tables import read_table

#: Token ids of one block, and blocks after which a group of documents is closed.
BLOCK_IDS = 1024
GROUP_BLOCKS = range_coder.LANES
#: Id after each document.
END = 0
#: Bytes of known pieces and their ids after which a worker forgets the half that it has not met lately.
REMEMBERED = 20 << 20
#: Bytes of text that are encoded together.
PORTION = 8 << 20
#: Pieces that such a tokenizer surely cuts in a word and what follows it; an apostrophe may belong to either.
WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is printed, else the next from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printed]
    return {b: chr(b if b in printed else 256 + others.index(b)) for b in range(256)}


def _cuts() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What pairs of neighbouring bytes (256 times the first plus the second) tell about a text's pieces.

    The first table has the pairs between which a piece surely ends.  The second has ASCII white space before anything
    else: the last of a run of white space is a piece by itself, or a space that belongs to the next word.  The third has
    the pairs that white space beyond ASCII may begin with.
    """
    byte = np.arange(256)
    space, letter = ((byte >= 9) & (byte <= 13)) | (byte == 32), (byte < 128) & np.isin(byte | 32, range(97, 123))
    other = (byte < 128) & ~space
    ends = (np.outer(letter, (byte < 128) & ~letter) | np.outer(other, space) | np.outer(space & (byte != 32), other))
    wide = np.isin(np.arange(1 << 16), [0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380])
    return ends.ravel(), np.outer(space, ~space).ravel(), wide


ENDS, LAST_SPACE, WIDE = _cuts()


def _pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Pieces that byte-level tokenizers never join characters across, and how many come before each text and after all.

    Most are words with the space before them, or what stands between two words.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return pa.array([], pa.string()), np.zeros(len(bounds), np.int64)
    data, bounds = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]
    pairs = data.astype(np.uint16) << 8
    pairs[:-1] |= data[1:]
    last = LAST_SPACE[pairs]
    # The last byte of a text has none after it.
    last[bounds[1:] - 1] = False
    last = np.flatnonzero(last)
    begins = np.append(False, ENDS[pairs])
    begins[last[~WIDE[pairs[last + 1]]]] = True
    begins[bounds] = True
    begins = np.flatnonzero(begins).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.string(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(data)])
    return pieces, np.searchsorted(begins, bounds)


GROUP = ("file int, part int, doc_ids array<bigint>, n_tokens array<bigint>, frequencies binary, "
         "blocks array<struct<n: int, crc32: bigint, data: binary>>")


@lru_cache(maxsize=1)
def batch_tokenizer(definition: str) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
    """Function from texts to the ids (uint32) of all, and how many come before each text and after all.

    ``definition`` is the tokenizer's JSON.  Strings of special tokens within a
    text are ordinary text, and none are added.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(definition)
    model.encode_special_tokens = True
    whole = lambda text: array("I", model.encode(text, add_special_tokens=False).ids).tobytes()
    spec = json.loads(definition)
    split = spec.get("pre_tokenizer") or {}
    by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                and not split.get("add_prefix_space") and not spec.get("normalizer"))

    def lists(texts: pa.StringArray, ids_of: Callable[[str], bytes]) -> pa.ListArray:
        found = [ids_of(text) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.uint32)))

    if not by_piece:
        def encode_whole(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
            found = lists(texts, whole)
            return found.values.to_numpy(), found.offsets.to_numpy()
        return encode_whole

    letters, merged = _byte_letters(), model.model.tokenize

    def ids_of(piece: str) -> bytes:
        word = WORD.fullmatch(piece)
        if not word:
            return whole(piece)
        found = [t.id for part in word.groups() if part for t in merged(part.encode().decode("latin-1").translate(letters))]
        return array("I", found).tobytes()

    # Pieces met before, their ids, and the number of the call that last met them.
    known, ids, met, calls = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32())), np.zeros(0, np.int64), 0

    def encode(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        nonlocal known, ids, met, calls
        pieces, before = _pieces(texts)
        # Known pieces come first, so they keep their numbers.
        numbered = pa.concat_arrays([known, pieces]).dictionary_encode()
        numbers, new = numbered.indices[len(known):], numbered.dictionary[len(known):]
        known, ids, calls = numbered.dictionary, pa.concat_arrays([ids, lists(new, ids_of)]), calls + 1
        met = np.append(met, np.zeros(len(new), np.int64))
        met[numbers.to_numpy()] = calls
        found = ids.take(numbers)
        if known.nbytes + ids.nbytes > REMEMBERED:
            kept = np.sort(np.argsort(-met, kind="stable")[:len(met) // 2])
            known, ids, met = known.take(pa.array(kept)), ids.take(pa.array(kept)), met[kept]
        return found.values.to_numpy(), found.offsets.to_numpy()[before]
    return encode


def tokenizer(definition: str) -> Callable[[str], np.ndarray]:
    """Function from one text to its ids, as ``batch_tokenizer`` finds them; many texts take less time together."""
    encode = batch_tokenizer(definition)
    return lambda text: encode(pa.array([text], pa.string()))[0]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], pa.StringArray]]:
    """Ids and texts of consecutive documents, about PORTION bytes of text at a time."""
    doc_ids, texts, total = [], [], 0
    for batch in filter(len, batches):
        column = batch.column("text").fill_null("").cast(pa.string())
        ends = total + np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        for last in [*np.flatnonzero(np.diff(ends // PORTION)) + 1, len(column)]:
            if doc_ids and ends[first] // PORTION > total // PORTION:
                yield doc_ids, pa.concat_arrays(texts)
                doc_ids, texts = [], []
            doc_ids += batch.column("doc_id")[first:last].to_pylist()
            texts.append(column[first:last])
            first, total = last, int(ends[last - 1])
    if doc_ids:
        yield doc_ids, pa.concat_arrays(texts)


def _groups(definition: str):
    """Rows of one file from its documents in order."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file = batch_tokenizer(definition), TaskContext.get().partitionId()
        doc_ids, held, total, part = [], [], 0, 0
        for portion, texts in _portions(batches):
            ids, bounds = encode(texts)
            for doc_id, first, last in zip(portion, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                doc_ids.append(doc_id)
                held.append(np.append(ids[first:last], np.uint32(END)))
                total += len(held[-1])
                if total >= GROUP_BLOCKS * BLOCK_IDS:
                    yield _group(file, part, doc_ids, held)
                    doc_ids, held, total, part = [], [], 0, part + 1
            # Idle workers would keep what Arrow has set aside.
            pa.default_memory_pool().release_unused()
        if held:
            yield _group(file, part, doc_ids, held)
    return groups


def _group(file: int, part: int, doc_ids: list[int | None], documents: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(documents)
    blocks = [ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    stored = range_coder.frequencies(ids)
    coded = [{"n": len(b), "crc32": zlib.crc32(b.astype("<u4").tobytes()), "data": data}
             for b, data in zip(blocks, range_coder.encode(blocks, range_coder.Frequencies(stored)), strict=True)]
    kind = pa.list_(pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary())]))
    return pa.RecordBatch.from_arrays(
        [pa.array([file], pa.int32()), pa.array([part], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
         pa.array([[len(d) for d in documents]], pa.list_(pa.int64())), pa.array([stored], pa.binary()),
         pa.array([coded], kind)],
        ["file", "part", "doc_ids", "n_tokens", "frequencies", "blocks"])


def write_tokens(docs: DataFrame, definition: str, path: str) -> None:
    """Write the token ids of ``docs`` (doc_id, text), each followed by END, in ascending order of doc_id.

    ``definition`` is the tokenizer's JSON.  Null texts count as empty; rows
    without an id come first, and rows with equal ids stay next to each other.
    """
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_groups(definition), GROUP).write.option("compression", "none").parquet(path))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            group = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            sizes = [b["n"] for b in group["blocks"]]
            order0 = range_coder.Frequencies(group["frequencies"])
            found = range_coder.decode([b["data"] for b in group["blocks"]], sizes, order0)
            for i, (ids, block) in enumerate(zip(found, group["blocks"], strict=True)):
                if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
                    raise ValueError(f"file {group['file']}, part {group['part']}, block {i} is damaged")
            ids = np.concatenate(found)
            del found
            ends = np.cumsum([0, *group["n_tokens"]]).astype(np.int32)
            n = len(group["doc_ids"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([group["file"]] * n, pa.int32()), pa.array([group["part"]] * n, pa.int32()),
                 pa.array(group["doc_ids"], pa.int64()), pa.array(ends[:-1], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                ["file", "part", "doc_id", "first", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(file, part, doc_id, first, ids) per document of the files at ``path``.

    ``first`` counts the token ids before the document in its part.  A block
    that does not match its checksum is an error.
    """
    def wide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(batches):
            yield batch.set_column(4, "ids", batch.column("ids").cast(pa.list_(pa.int64())))

    return spark.read.schema(GROUP).parquet(path).mapInArrow(
        wide, "file int, part int, doc_id bigint, first bigint, ids array<bigint>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document of the files at ``path``.

    ``start`` counts the token ids of all documents before it, and the checksum
    is over the ids as little-endian 32-bit integers.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(batches):
            lists = batch.column("ids")
            data, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            crcs = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(np.diff(ends), pa.int64()), pa.array(crcs, pa.int64())],
                ["file", "part", "doc_id", "first", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(GROUP).parquet(path)
    # One row for each group of some two million token ids.
    sizes = stored.select("file", "part", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    totals = sizes.toPandas().sort_values(["file", "part"])
    totals["before"] = totals["n"].cumsum() - totals["n"]
    before = spark.createDataFrame(totals[["file", "part", "before"]], "file int, part int, before bigint")
    found = stored.mapInArrow(digest, "file int, part int, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(F.broadcast(before), ["file", "part"]).select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and return their digests, read from there."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = fresh_dir(docs.sparkSession, "tokens")
    write_tokens(docs, definition, path)
    return token_digests(docs.sparkSession, path)


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, after writing and reading them."""
    return tokenized(read_table(spark, root, "documents"))
