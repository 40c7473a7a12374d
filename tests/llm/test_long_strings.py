import base64
import os
import random
import time
from pathlib import Path

import numpy as np
import tiktoken

from cartwheel.llm import bpe


def test_long_strings_without_spaces(spark):
    content = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)  # made-up strings: letters, few letters, one letter, other scripts
    texts = ["".join(draw.choice(a) for _ in range(n)) for a, n in (("abcdefghijklmnopqrst", 400_000), ("ab", 3000), ("aaab", 5000), ("a", 257), ("漢字語文é", 2000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    start = time.monotonic()
    found = {r["doc_id"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in bpe.encode(rows, content).collect()}
    assert time.monotonic() - start < 60
    assert all(found[i] == library.encode_ordinary(t) for i, t in enumerate(texts))
