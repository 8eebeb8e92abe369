"""Token ids, cuts and places of packed documents."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from paneldash.llm.packing import Capacity, pack, plan_sequences, token_pieces

ODD = ["", None, "a  b", "\n\nword  ", "it's 'tis ''s x's's 'll'll we'RE don't", "\tx \t y",
       "é١٢ ½x_y__z!!", "a b 　 c", "<|endoftext|>", " 's", " ", "'", "x\x1cy\x85z",
       "one <|endoftext|> two<|endoftext|><|endoftext|>'s  <|endoftext|", "日本 語😀😀 a", "\r\n \r\n", "o'l", "word " * 5000, "word " * 1023, "word " * 1022]


def test_pieces_and_places(spark, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = dict(enumerate(ODD + [prose(i, 5 + 40 * i) for i in range(40)]))
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int")
    pieces = token_pieces(df, path, 1024, 2)
    rows = pack(pieces).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        own = sorted(documents[i], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.length == 1024 for r in own[1:]) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0] + [p[1] for p in places])[:-1].tolist()
        assert sum(p[1] for p in places) <= 1024
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 1024 + 1
    assert pack(pieces.limit(0)).count() == 0


def test_every_capacity_holds():
    rng = np.random.default_rng(2)
    counts = {int(k): int(n) for k, n in enumerate(rng.integers(0, 50, 100), 1) if n}
    capacity = Capacity(tokens=100, documents=4, attention=6000 + 4000, weights=(1, 0.5, 0.5))
    filled, seen = defaultdict(list), defaultdict(int)
    for length, first, end, sequence, offset in plan_sequences(counts, capacity):
        assert first == seen[length]
        seen[length] = end
        for k in range(end - first):
            filled[sequence + k].append((offset, length))
    assert dict(seen) == counts
    for places in filled.values():
        sizes = [s for _, s in sorted(places)]
        assert [o for o, _ in sorted(places)] == np.cumsum([0] + sizes)[:-1].tolist()
        assert sum(sizes) <= 100 and len(sizes) <= 4 and sum(s * s for s in sizes) <= 10_000


def test_each_capacity_alone_closes_a_sequence():
    room = {"tokens": 100, "documents": 100, "attention": 10_000}
    for least, sequences in (({}, 1), ({"tokens": 30}, 2), ({"documents": 2}, 3), ({"attention": 300}, 2)):
        plan = plan_sequences({10: 6}, Capacity(**room | least))
        used = {sequence + k for _, first, end, sequence, _ in plan for k in range(end - first)}
        assert len(used) == sequences
