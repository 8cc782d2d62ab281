"""Importance resampling against a plain version on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from covisit.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = WORD.findall(lowered)
    return len(found), [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def plain(docs, target, sample):
    bucket = lambda run: zlib.crc32(run.encode()) % sample.buckets
    counts = [Counter(bucket(r) for _, text in rows for r in runs(text, sample.longest)[1]) for rows in (docs, target)]
    totals = [sum(c.values()) for c in counts]
    gain = lambda b: math.floor(1000 * math.log((counts[1][b] + 1) * (totals[0] + sample.buckets)
                                                / ((counts[0][b] + 1) * (totals[1] + sample.buckets))))
    rows = []
    for doc_id, text in docs:
        n_words, own = runs(text, sample.longest)
        weight = sum(gain(bucket(r)) for r in own)
        h = int(hashlib.sha256(f"{sample.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    able = sorted((r for r in rows if r[4] >= sample.min_words), key=lambda r: (-r[3], r[0] or -1))
    rank = {id(r): i + 1 for i, r in enumerate(able[:len(able) * sample.percent // 100])}
    return sorted((tuple([*r[:4], rank.get(id(r))]) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_weights_and_ranks_equal_the_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "HEAD_SIZE", 15)
    monkeypatch.setattr(resampling, "_COUNTED", 50)
    pick = random.Random(longest)
    vocabulary = ["the", "The", "ÉTÉ", "été", "x1", "don't", "漢字", "a-b", "w" * 90] + [f"tail{i}" for i in range(300)]
    text = lambda n: " ".join(pick.choice(vocabulary[:9] if pick.random() < 0.6 else vocabulary) for _ in range(n))
    docs = [(i, text(pick.randint(0, 40))) for i in range(200)] + [(900, None), (901, ""), (902, "the " * 30_000), (None, text(30)), (5, "Twice"), (5, "Twice")]
    target = [(i, text(15)) for i in range(20)] + [(None, None)]
    sample = resampling.Sample(longest=longest, buckets=97, percent=30)
    schema = "doc_id BIGINT, text STRING, weight INT, buckets STRING"
    found = resampling.resample(spark.createDataFrame([(*r, 1, "x") for r in docs], schema),
                                spark.createDataFrame(target, "item_id BIGINT, text STRING"), sample)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(docs, target, sample)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(i, "one two " * 15) for i in range(20)], "doc_id BIGINT, text STRING")
    found = resampling.resample(docs, docs.limit(0)).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert resampling.resample(docs.limit(0), docs).count() == 0
