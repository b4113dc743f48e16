"""Training the toxicity classifier fits beside a Spark driver of ordinary size."""

import tracemalloc

import numpy as np

from logwarden.llm import toxicity


def test_training_takes_few_bytes_for_each_distinct_word():
    words = [f"word{n * 7919 % 1_000_003}x" for n in range(60_000)]  # made up for the test
    texts = [" ".join(words[n:n + 600]) for n in range(0, len(words), 600)]
    tracemalloc.start()
    try:
        toxicity.fit(texts, np.arange(len(texts)) % 2 == 0, ["en"] * len(texts), epochs=0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 250 * len(words)


def test_parts_count_once_for_each_text():
    texts = ["storm storms", "storm storm", "Storm cloud", "cloud", "left aside", "cloud cloud"]
    model = toxicity.fit(texts, np.array([True, False] * 3), ["en"] * 6, epochs=1)
    known = set(model.hashes)
    assert toxicity.part_hashes("storm")[0] in known and toxicity.part_hashes("cloud")[0] in known
    assert toxicity.part_hashes("storms")[0] not in known and toxicity.UNSEEN not in known
    assert sorted(model.hashes.values()) == list(range(1, len(known) + 1))
    assert not model.embeddings[toxicity.UNSEEN].any()
