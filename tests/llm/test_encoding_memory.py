"""Memory for encoding texts without repeated words."""

import subprocess
import sys

ENCODE = """
import resource
import numpy as np
import pyarrow as pa
from tideline.llm import bpe

letters = np.random.default_rng(1).integers(97, 123, 4 << 20, dtype=np.uint8)
letters[::9] = 32
text = letters.tobytes().decode()
texts = pa.array([text[at + 1 : at + 9000] for at in range(0, len(text), 9000)])
tokenizer = bpe.read_tokenizer(bpe.tokenizer_file())
bpe.encode(tokenizer, texts[:1])
peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10
before = peak()
bpe.encode(tokenizer, texts)
print(peak() - before)
"""


def test_encodings_are_not_held_together():
    """Random letters made up for the test, as words of eight."""
    done = subprocess.run([sys.executable, "-c", ENCODE], capture_output=True, text=True, check=True)
    assert int(done.stdout) < 150
