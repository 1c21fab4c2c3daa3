"""Packing, token files and the BPE codec against the tokenizers library."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recordflow.llm import chunked_bpe
from recordflow.llm.chunked_bpe import ChunkedBpe, codec_for, decode_documents, encode_documents
from recordflow.llm.packing import pack_documents, plan_sequences
from recordflow.llm.token_files import read_shard, read_token_files, write_token_files
from recordflow.llm.word_encoder import default_tokenizer, encoder_for


@pytest.fixture(scope="module")
def word_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))
    return {d: tokenizer.encode(t or "", add_special_tokens=False).ids for d, t in texts.items()}


def best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    n = 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        n += at == len(rooms)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return n


def test_plan_equals_best_fit_one_by_one():
    rng = random.Random(1)
    for capacity in (10, 50, 2048):
        for _ in range(30):
            lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 300))]
            held = defaultdict(list)
            plan = plan_sequences(Counter(lengths), capacity)
            for length, n in Counter(lengths).items():
                runs = plan[plan[:, 0] == length]
                runs = runs[np.argsort(runs[:, 1])]
                for rank in range(n):
                    _, first, sequence, each, offset = runs[np.searchsorted(runs[:, 1], rank, side="right") - 1]
                    nth = rank - first
                    held[sequence + nth // each].append((offset + nth % each * length, length))
            for places in held.values():
                places.sort()
                assert [p for p, _ in places] == list(np.cumsum([0] + [n for _, n in places])[:-1])
                assert sum(n for _, n in places) <= capacity
            assert len(held) == best_fit(lengths, capacity)


def test_packed_pieces(documents, word_ids):
    rows = pack_documents(documents, with_ids=True).collect()
    whole, held = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) and r.length == len(r.ids) <= 2048
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole[r.doc_id] += r.ids
        held[r.sequence_id].append((r.offset, r.length))
    assert whole == {d: ids + [0] for d, ids in word_ids.items()}
    for places in held.values():
        places.sort()
        assert [p for p, _ in places] == list(np.cumsum([0] + [n for _, n in places])[:-1])
        assert sum(n for _, n in places) <= 2048


def test_token_files(spark, documents, word_ids, scratch_dir):
    folder = f"{scratch_dir}/tokens"
    shards = write_token_files(documents, folder, sequence=64).collect()
    at, expected = 0, []
    for doc in sorted(word_ids):
        ids = word_ids[doc] + [2]
        expected.append((doc, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(tuple(r) for r in read_token_files(spark, folder).collect()) == expected
    assert sum(s.n_tokens for s in shards) == at
    stored = {doc: ids.tolist() for s in shards for doc, _, ids in read_shard(folder, s.name)}
    assert stored == {d: ids + [2] for d, ids in word_ids.items()}


def test_bpe_round_trip(documents, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    encoded = encode_documents(documents)
    expected = {d: tokenizer.encode(t or "", add_special_tokens=False).ids for d, t in texts.items()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    decoded = {r.doc_id: r.decoded for r in decode_documents(encoded).collect()}
    assert decoded == {d: t or "" for d, t in texts.items()}


def test_marks_after_every_letter():
    """Some letters are taken apart before encoding, which ties their accent to the mark that follows."""
    path = default_tokenizer("word_bpe_49k.json")
    ideographs = (range(0x3400, 0xD7A4), range(0x17000, 0x1B000), range(0x20000, 0x2F800), range(0x30000, 0x40000))
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not any(c in r for r in ideographs)]
    letters += [chr(r[0]) for r in ideographs]
    texts = [" ".join(f"a{c}{mark}" for c in letters[i : i + 500] for mark in ",.;:!?") for i in range(0, len(letters), 500)]
    ids, bounds = encoder_for(path).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for text, e, a, b in zip(texts, expected, bounds, bounds[1:]):
        assert ids[a:b].tolist() == e.ids, text[:3]


SCRIPTS = [
    "the cat's so they'll ", "приветмир ", "一二三的是不了人", "हिन्दीक़ ", "한국어를", "กขฃคฅ", "0123", "é à ü", "'s're'll",
    " \n\t  \u00a0\u3000", "!?-.'\"", "🏠😀", "aaaa", "====", "<|endoftext|>",
]


@pytest.mark.parametrize("seed", range(4))
def test_chunk_joins_agree_in_every_script(seed):
    """Random text whose words, if any, are longer than chunks or shorter, with repeated passages."""
    rng = random.Random(seed)
    path = default_tokenizer("byte_bpe_50k.json")
    texts = []
    for _ in range(300):
        some = rng.sample(SCRIPTS, rng.randint(1, 4))
        texts.append("".join(rng.choice(rng.choice(some)) if rng.random() < 0.9 else rng.choice(some) for _ in range(rng.choice([50, 900]))))
    texts += [a + b for a, b in zip(texts, texts[7:])]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert codec_for(path).encode(pa.array(texts)).to_pylist() == [e.ids for e in expected]


def test_passages_are_encoded_once_in_every_script():
    """A long passage without any space gives no new chunks but those around its ends."""
    codec = ChunkedBpe(default_tokenizer("byte_bpe_50k.json"))
    rng = random.Random(3)
    passage = "".join(rng.choice("一二三的是不了人我在有他这中大来上国") for _ in range(5000))
    codec.encode(pa.array([passage]))
    before = len(codec.known)
    codec.encode(pa.array(["前" + passage, "后面" + passage + "。"]))
    assert before > 40 and len(codec.known) - before < 12


def test_decoding_works_in_bounded_slices(monkeypatch):
    monkeypatch.setattr(chunked_bpe, "DECODED_BYTES", 100)
    codec = codec_for(default_tokenizer("byte_bpe_50k.json"))
    texts = ["word " * n for n in (0, 3, 300, 1, 0, 40)]
    batch = pa.record_batch([codec.encode(pa.array(texts))], ["ids"])
    parts = list(codec.slices(batch.slice(1)))
    assert len(parts) > 1
    assert [t for p in parts for t in codec.decode(p.column(0)).to_pylist()] == texts[1:]


def test_ids_that_are_no_text_decode_like_the_library(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    ids = tokenizer.encode("東京", add_special_tokens=False).ids[:1]
    found = decode_documents(spark.createDataFrame([(1, ids), (2, None)], "doc_id long, ids array<int>")).collect()
    assert [r.decoded for r in found] == [tokenizer.decode(ids, skip_special_tokens=False), ""]


def test_empty_tables_and_repeated_rows(spark, no_documents, repeated_rows, scratch_dir):
    for run in (pack_documents, encode_documents):
        assert run(no_documents).collect() == []
        assert run(repeated_rows).count() == 4
    write_token_files(no_documents, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").collect() == []
    write_token_files(repeated_rows, f"{scratch_dir}/repeated")
    assert [r.doc_id for r in read_token_files(spark, f"{scratch_dir}/repeated").orderBy("start").collect()] == [None, None, 1, 1]
