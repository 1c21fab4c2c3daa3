"""Byte-level BPE encoding that encodes chunks shared between documents once, and decoding.

A rolling hash over the last bytes cuts texts into chunks, so equal passages are cut alike wherever
they stand and in whatever script they are written.  Every distinct chunk is encoded once.  A chunk
encoded alone can differ from the same bytes inside a text only near its ends.  Each join is
therefore repaired: the stretch around it is encoded too, and must give the same tokens as the two
chunks where it overlaps them.  Where it doesn't, the cut is given up, and the two chunks
are encoded as one, until all joins agree.

Agreement proves the result.  How the text is split before bytes are merged depends on no more than
three characters on either side, and a sequence of tokens is the encoding of its text if each two
neighbours are the encoding of theirs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.word_encoder import default_tokenizer, small_batches
from recordflow.session import ship_package

# Cuts are at least this far apart; the hash proposes one about as often.
MIN_CHUNK = 128
# A stretch reaches between NEAR and FAR bytes into each chunk, and must agree beyond the first SURE.
SURE, NEAR, FAR = 14, 24, 31
# Ids are decoded in slices of about so many bytes of text.
DECODED_BYTES = 4 << 20
MAX_KNOWN_BYTES = 48 << 20
# How this family of tokenizers splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_codecs: dict[str, ChunkedBpe] = {}


def codec_for(path: str) -> ChunkedBpe:
    """This worker's codec for a tokenizer file, kept between tasks."""
    if path not in _codecs:
        _codecs[path] = ChunkedBpe(path)
    return _codecs[path]


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write visible Latin-1 bytes as themselves, the others from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Chunk:
    """The ids of a piece of text and where a stretch over each of its ends meets them.

    head and tail hold the place among the ids, how many bytes lie between it and the end of the
    chunk, and the ids that a stretch must repeat there.  They are None where no token ends well.
    """

    __slots__ = ("head", "ids", "tail")

    def __init__(self, piece: bytes, ids: list[int], sizes: list[int]):
        self.ids, self.head, self.tail = ids, None, None
        size = len(piece)
        if size < 2 * FAR:
            return
        end = before = after = 0
        for i, token in enumerate(ids, 1):
            end += sizes[token]
            if end <= SURE:
                after = i
            elif end > FAR:
                break
            elif end >= NEAR and piece[end] >> 6 != 2:
                self.head = (i, end, ids[after:i])
                break
        end = 0
        for i, token in enumerate(reversed(ids), 1):
            end += sizes[token]
            if end <= SURE:
                before = i
            elif end > FAR:
                break
            elif end >= NEAR and piece[size - end] >> 6 != 2:
                self.tail = (len(ids) - i, end, ids[len(ids) - i : len(ids) - before])
                break


class ChunkedBpe:
    """Encodes and decodes as tokenizers does with the same byte-level BPE file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or any(" " in s for s in special):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer of the supported kind")
        byte = _byte_of_char()
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        texts = {i: t for t, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        parts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.token_bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.token_ends = np.cumsum([len(p) for p in parts])
        self.sizes = [len(p) for p in parts]
        self.token_sizes = np.array(self.sizes)
        self.special = [t.encode() for t in special]
        self.known: dict[bytes, Chunk] = {}
        self.known_bytes = 0
        self.gear = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the rolling hash cuts the texts that lie between bounds."""
        rolling = self.gear[data]
        for step in (1, 2, 4, 8):  # the window doubles up to 16 bytes
            rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
        cuts = np.flatnonzero(rolling >> np.uint32(16) & np.uint32(MIN_CHUNK - 1) == 0)
        cuts = cuts[np.diff(cuts, prepend=-MIN_CHUNK) >= MIN_CHUNK]
        after = np.searchsorted(bounds, cuts, side="right")
        inside = after < len(bounds)
        cuts, after = cuts[inside], after[inside]
        cuts = cuts[(cuts - bounds[after - 1] >= MIN_CHUNK) & (bounds[after] - cuts >= MIN_CHUNK)]
        for _ in range(3):  # to the start of a character
            cuts = cuts + (data[cuts] >> 6 == 2)
        text = data.tobytes()
        for word in self.special:
            at = text.find(word)
            while at >= 0:
                cuts = cuts[(cuts <= at) | (cuts >= at + len(word))]
                at = text.find(word, at + len(word))
        return cuts

    def _chunk(self, piece: bytes) -> Chunk:
        chunk = self.known.get(piece)
        if chunk is None:
            if any(word in piece for word in self.special):
                ids = self.encoding.encode(piece.decode(), allowed_special="all")
            else:
                ids = self.encoding.encode_ordinary(piece.decode())
            chunk = self.known[piece] = Chunk(piece, ids, self.sizes)
            self.known_bytes += 500 + len(piece) + 8 * len(ids)
        return chunk

    def _join(self, text: bytes, cut: int, left: Chunk, right: Chunk) -> list[int] | None:
        """The ids of the stretch around a cut, or None where they don't agree with the chunks'."""
        if left.tail is None or right.head is None:
            return None
        (_, back, before), (_, ahead, behind) = left.tail, right.head
        ids = self._chunk(text[cut - back : cut + ahead]).ids
        agrees = ids[: len(before)] == before and ids[len(ids) - len(behind) :] == behind
        return ids if agrees and len(ids) >= len(before) + len(behind) else None

    def _text_ids(self, text: bytes, cuts: list[int]) -> list[int]:
        """The ids of the text between the first and the last cut."""
        while True:
            chunks = [self._chunk(text[a:b]) for a, b in zip(cuts, cuts[1:])]
            joins = [self._join(text, cut, *pair) for cut, pair in zip(cuts[1:], zip(chunks, chunks[1:]))]
            if None not in joins:
                break
            cuts = [cuts[0], *(cut for cut, ids in zip(cuts[1:], joins) if ids is not None), cuts[-1]]
        ids, skip = [], 0
        for chunk, joined, after in zip(chunks, joins, chunks[1:]):
            ids += chunk.ids[skip : chunk.tail[0]]
            ids += joined
            skip = after.head[0]
        return ids + chunks[-1].ids[skip:]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text; a NULL text counts as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or bounds[0] == bounds[-1]:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        if self.known_bytes > MAX_KNOWN_BYTES:
            self.known, self.known_bytes = {}, 0
        starts = np.unique(bounds)
        cuts = np.union1d(self._cuts(data, starts), starts)
        text, ids, offsets = data.tobytes(), [], [0]
        for first, last in zip(np.searchsorted(cuts, bounds[:-1]), np.searchsorted(cuts, bounds[1:])):
            ids += self._text_ids(text, cuts[first : last + 1].tolist()) if first < last else []
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def slices(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The rows in parts whose last column, lists of ids, stands for about DECODED_BYTES of text each."""
        lists = batch.column(batch.num_columns - 1)
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        ids = lists.flatten().to_numpy()
        sizes = [self.token_sizes[ids[a:b]].sum() for a, b in zip(offsets, offsets[1:])]
        part = np.cumsum(sizes, dtype=np.int64) // DECODED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of every list of ids; bytes that are no UTF-8 become replacement characters."""
        ids = lists.flatten().to_numpy()
        sizes = self.token_sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.token_bytes[np.repeat(self.token_ends[ids] - ends[1:], sizes) + np.arange(ends[-1])]
        offsets = lists.offsets.to_numpy()
        bounds = ends[offsets - offsets[0]]
        raw = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lists), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
        )
        try:
            return raw.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.string())


def encode_documents(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: doc_id and the ids of its whole text (NULL text: none).

    Repeated rows and repeated or NULL ids are kept as they are; other columns are not read.
    """
    ship_package(docs.sparkSession)
    tokenizer = tokenizer or default_tokenizer("byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.record_batch([batch.column(0), codec_for(tokenizer).encode(batch.column(1))], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None, ids_col: str = "ids") -> DataFrame:
    """The input rows with their ids replaced by the text that they stand for, as decoded."""
    ship_package(encoded.sparkSession)
    tokenizer = tokenizer or default_tokenizer("byte_bpe_50k.json")
    others = [c for c in encoded.columns if c != ids_col]
    rows = encoded.select(*others, F.coalesce(ids_col, F.array().cast("array<int>")).alias("decoded"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer)
        for batch in batches:
            for part in codec.slices(batch):
                text = codec.decode(part.column(part.num_columns - 1))
                yield pa.record_batch([*part.columns[:-1], text], [*others, "decoded"])

    schema = encoded.select(*others, F.lit("").alias("decoded")).schema
    return rows.mapInArrow(decode, schema)
