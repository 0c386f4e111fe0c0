"""Packing: exact ids, whole pieces, gapless sequences."""

from __future__ import annotations

import math
import os
import random

from shelfwatch.llm import packing

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_sequences_round_trip_to_the_tokenizer(spark, documents):
    from tokenizers import Tokenizer
    made = random.Random(8)
    texts = [" ".join(made.choices(["one", "zwei", "trés", "\n", "", "4,5", "!!", "word's"], k=made.randrange(1, 90))) for _ in range(60)]
    texts += [None, "", "a  b   c \n d", "end<|endoftext|>text", "long " * 700]
    docs = documents(list(enumerate(texts)))
    layout = packing.pack_documents(docs, TOKENIZERS, 256, slice_rows=10)
    sequences = {r.sequence_id: r.ids for r in packing.sequence_ids(docs, layout, TOKENIZERS).collect()}
    assert max(map(len, sequences.values())) <= 256
    pieces = sorted(layout.collect(), key=lambda r: (r.doc_id, r.piece))
    exact = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        own = [r for r in pieces if r.doc_id == k]
        ids = [i for r in own for i in sequences[r.sequence_id][r.offset:r.offset + r.length]]
        assert ids == exact.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 256 for r in own[1:])
    assert sum(map(len, sequences.values())) == sum(r.length for r in pieces)
    assert packing.pack_documents(documents([]), TOKENIZERS).count() == 0


def test_best_two_fit_uses_every_piece_and_few_sequences():
    made = random.Random(3)
    counts = {length: made.randrange(1, 40) for length in made.sample(range(1, 2049), 300)}
    layouts = packing.best_two_fit(counts)
    used: dict[int, int] = {}
    for times, lengths in layouts:
        assert sum(lengths) <= 2048
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == counts
    # No two pieces of more than half a sequence share one.
    bound = max(math.ceil(sum(length * n for length, n in counts.items()) / 2048),
                sum(n for length, n in counts.items() if length > 1024))
    assert sum(times for times, _ in layouts) <= 1.03 * bound
