"""Result columns of the document jobs over stored tables, against plain Python."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
import xxhash
from compare import data_dir

from shelfwatch.llm import language, repeated_spans, secrets, simhash, toxicity
from shelfwatch.llm.tables import corpus_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = [(r.doc_id, r.text or "") for r in corpus_table(spark, folder, "documents").select("doc_id", "text").collect()]
    return sorted(rows)


def _digest(text):
    return sha256(text.encode()).hexdigest()


def test_secret_digests(spark, folder, texts):
    want = Counter()
    for doc_id, text in texts:
        found = []
        for rank, (kind, (pattern, group, least)) in enumerate(secrets.RULES.items()):
            found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
        told = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        kinds = Counter(f[3] for f in found)
        want[doc_id, kinds["assign"], kinds["access"], kinds["hex"], _digest(told), told] += 1
    assert Counter(map(tuple, secrets.document_secrets(spark, folder).collect())) == want


def test_digests_without_repeated_passages(spark, folder, texts):
    first, want = {}, {}
    for doc_id, text in texts:
        words = WORD.findall(text)
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), doc_id) < doc_id:
                keep[k:k + 13] = [False] * 13
        left = " ".join(w for w, stays in zip(words, keep) if stays)
        want[doc_id] = (len(words), len(words) - sum(keep), _digest(left))
    found = repeated_spans.unique_documents(spark, folder).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want


def test_fingerprints_and_their_groups(spark, folder, texts):
    prints = {}
    for doc_id, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_fingerprints(spark, folder).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


@pytest.mark.parametrize("job,parts,held", [(toxicity.document_toxicity, 5, 0), (language.document_languages, 3, 1)])
def test_held_out_rows_and_scores(spark, folder, texts, job, parts, held):
    found = job(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in found) == Counter((i, crc32(str(i).encode()) % parts == held) for i, _ in texts)
    assert all(0 <= r.score <= 1 for r in found)
    if job is toxicity.document_toxicity:
        assert all(r.predicted == (r.score >= 0.5) for r in found)
    else:
        wordless = {i for i, text in texts if not any(c.isalpha() for c in text)}
        assert {r.doc_id for r in found if r.lang_pred == "und"} >= wordless
