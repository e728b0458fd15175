import re

import numpy as np
import pyarrow as pa

from tideflow.llm import words

TEXTS = ["Ab c1-d\n", None, "", "  ", "é ü\tZ", "x" * 3000 + " y", "end", "a\x00b"]


def test_words_match_a_regular_expression():
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for size in (1, 10, 1 << 20):
        found = []
        for data, offsets in words.batches(pa.array(TEXTS), size):
            data = words.LOWER[data]
            starts, ends, first = words.find_words(data, offsets, words.ALPHANUMERIC)
            found += [[data[s:e].tobytes() for s, e in zip(starts[a:b], ends[a:b])] for a, b in zip(first[:-1], first[1:])]
        assert found == [pattern.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode())) for t in TEXTS]


def test_hashes_depend_on_the_words_alone():
    data = np.frombuffer(b"one two one 123456789 12345678 123456789x 123456789", np.uint8)
    starts, ends, _ = words.find_words(data, np.array([0, len(data)]), words.NOT_SPACE)
    hashes = words.hash_words(data, starts, ends).tolist()
    assert hashes[0] == hashes[2] and hashes[3] == hashes[6]
    assert len(set(hashes)) == 5
