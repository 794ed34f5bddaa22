"""Token ids of a corpus in a compact binary format.

Every id takes the least number of bits that the vocabulary needs. Ids are
packed in blocks of whole documents; each block records where it starts and
where its documents end, so a reader can unpack any block on its own with a few
array operations. Blocks are rows of a Parquet table, which Spark can write to
and prune on any storage.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bytes of text encoded together: a word that they repeat is looked up once.
_GROUP_BYTES = 8 << 20
# New words encoded together: meanwhile the tokenizer takes many times their size.
_WORDS_AT_ONCE = 10_000
_BLOCK_SCHEMA = ("part int, block int, start long, bits int, n_tokens long, doc_ids array<long>, "
                 "lengths array<long>, packed binary")


def id_bits(vocabulary: int) -> int:
    """Least number of bits that holds every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype("<u4")[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int, first: int = 0) -> np.ndarray:
    """``count`` ids from position ``first`` on; only their own bytes are read."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, first * bits // 8).astype("<u4")
    begin, end = first * bits, (first + count) * bits
    raw = np.frombuffer(packed, np.uint8)[begin // 8:(end + 7) // 8]
    spread = np.unpackbits(raw, bitorder="little")[begin % 8:begin % 8 + count * bits].reshape(count, bits)
    out = np.zeros(count, "<u4")
    for bit in range(bits):
        out |= spread[:, bit].astype(np.uint32) << np.uint32(bit)
    return out


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of each run of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)] if len(values) else []
    return zip(cuts, cuts[1:])


class CachedEncoder:
    """Encodes texts word by word, asking a byte-level tokenizer only for words not seen lately.

    Such a tokenizer never joins a space or line break to what stands before
    it, so a text's ids are those of its words, each with the one space or line
    break before it. Texts with other runs of white space or with the text of a
    special token are encoded whole.
    """

    def __init__(self, definition: str, end_id: int, cached_words: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        # Once half of the words are new, those not used since then are forgotten.
        self.generation = cached_words // 2
        self.words: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        begins = [i for token, i in self.tokenizer.get_vocab().items() if token[:1] in ("Ġ", "Ċ")]
        self.begins = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.begins[begins] = True

    def _ids(self, text: str) -> np.ndarray:
        # The fast call leaves out the tokens' positions in the text.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        plain = []
        for word in words:
            inner = word[1:] if word[:1] == "\n" else word
            if not inner or inner != inner.strip():
                self.words[word] = None
            else:
                plain.append(word)
        ids = self._ids("".join(word if word[0] == "\n" else " " + word for word in plain))
        starts = np.flatnonzero(self.begins[ids]) if len(ids) else ids
        if len(starts) == len(plain):
            data, cuts = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
            self.words.update((w, data[a:b]) for w, a, b in zip(plain, cuts, cuts[1:]))
        else:
            self.words.update((w, self._ids(w if w[0] == "\n" else " " + w).tobytes()) for w in plain)

    def _lookup(self, words: list[str]) -> list[bytes | None]:
        """Ids of some distinct words; None where a text with the word must be encoded whole."""
        if len(self.words) > self.generation:
            self.words, self.older = {}, self.words
        unseen = [word for word in words if word not in self.words]
        known = {word: self.older[word] for word in unseen if word in self.older}
        self.words.update(known)
        new = [word for word in unseen if word not in known]
        for begin in range(0, len(new), _WORDS_AT_ONCE):
            self._learn(new[begin:begin + _WORDS_AT_ONCE])
        return [self.words[word] for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each followed by the end id, and the number of ids of each.

        A null text counts as empty.
        """
        if not len(texts):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # With a line break in front, the first word is like one at the start of a line.
        empty, line_break = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
        split = pc.split_pattern(
            pc.binary_join_element_wise(empty, pc.replace_substring(texts, "\n", " \n"), line_break), " ")
        coded = split.flatten().dictionary_encode()
        known = self._lookup(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Words without ids of their own get a place holder, which is replaced below.
        _, ends, ids = pa.array([i or b"    " for i in known], pa.large_binary()).take(coded.indices).buffers()
        firsts = split.offsets.to_numpy()
        bounds = np.frombuffer(ends, np.int64)[firsts] // 4
        tokens = np.r_[np.frombuffer(ids, "<u4", bounds[-1]), np.uint32(self.end_id)]
        # The line break in front of each text gives way to the end id of the text before.
        tokens[bounds[:-1]] = self.end_id
        tokens, lengths = tokens[1:], np.diff(bounds)
        apart = np.zeros(len(texts), bool)
        if None in known:
            unusual = np.array([i is None for i in known], bool)[coded.indices.to_numpy()]
            apart |= np.diff(np.r_[0, np.cumsum(unusual)][firsts]) > 0
        for token in self.special:
            apart |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if apart.any():
            pieces, done = [], 0
            for at in np.flatnonzero(apart).tolist():
                whole = self._ids(texts[at].as_py())
                pieces += [tokens[done:bounds[at]], whole, [self.end_id]]
                done, lengths[at] = bounds[at + 1], len(whole) + 1
            tokens = np.concatenate([*pieces, tokens[done:]]).astype("<u4")
        return tokens, lengths


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str, end_id: int) -> CachedEncoder:
    """An encoder that a worker process keeps from task to task, with the words it has seen."""
    return CachedEncoder(definition, end_id)


def token_counter(tokenizer_file: str) -> Callable[[Column], Column]:
    """A function that turns a text column into its numbers of tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        _, lengths = worker_encoder(definition, 0).encode(pa.array(texts, pa.string()))
        return pd.Series(lengths - 1)

    return count


def write_token_ids(docs: DataFrame, tokenizer_file: str, location: str, end_id: int = 2,
                    block_tokens: int = 65536, order_by: Sequence[Column] = ()) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``location`` in the order of ``order_by``.

    Without ``order_by`` documents are written in ascending doc_id order.

    The tokenizer file is read here and sent along, so workers need no copy.
    Each text is followed by ``end_id``. Null texts are empty. In
    doc_id order, rows with a null doc_id come first, rows that share one are
    ordered by text. A block has about ``block_tokens`` ids; documents are never split.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from blocks(batches)
        # The worker process stays for later tasks, which may need the memory elsewhere.
        pa.default_memory_pool().release_unused()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(definition, end_id), TaskContext.get().partitionId()
        bits = id_bits(len(encoder.begins))
        block = start = 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            for begin, stop in _runs(np.cumsum(sizes) // _GROUP_BYTES):
                group = batch.slice(begin, stop - begin)
                tokens, lengths = encoder.encode(group.column(1))
                ends = np.cumsum(lengths)
                for first, last in _runs((ends - lengths) // block_tokens):
                    own = tokens[ends[first] - lengths[first]:ends[last - 1]]
                    row = {"part": part, "block": block, "start": start, "bits": bits, "n_tokens": len(own),
                           "doc_ids": group.column(0)[first:last].to_pylist(), "lengths": lengths[first:last].tolist(),
                           "packed": pack_ids(own, bits)}
                    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()),
                             pa.list_(pa.int64()), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))
                    block, start = block + 1, start + len(own)

    places = {f"__place{i}": key for i, key in enumerate(order_by or (F.col("doc_id").cast("long"), F.xxhash64("text")))}
    (docs.select(F.col("doc_id").cast("long"), "text", *[key.alias(name) for name, key in places.items()])
     .repartitionByRange(*places).sortWithinPartitions(*places).select("doc_id", "text").mapInArrow(encode, _BLOCK_SCHEMA)
     .write.mode("errorifexists").parquet(location))


def read_token_ids(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit numbers, end id included.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(location)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file of the table.
    offsets = F.broadcast(parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                data = unpack_ids(block["packed"], block["bits"], block["n_tokens"]).tobytes()
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(ends - lengths + block["first"]),
                     pa.array(lengths), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(offsets, "part")
            .select((F.col("start") + F.col("offset")).alias("first"), "bits", "n_tokens", "doc_ids", "lengths", "packed")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))
