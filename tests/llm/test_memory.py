import os
import random
import subprocess
import sys

from lifelens.llm.decontamination import Items

# A process of its own, as a Spark worker is: other tests leave memory behind.
TASK = """
import random
import re

import pyarrow as pa

from lifelens.llm.memory import release_unused
from lifelens.llm.shingle_join import _profiles

def held():
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) / 1024

# Made-up texts.
rng = random.Random(5)
words = [f"word{i}" for i in range(5000)]
text = " ".join(rng.choices(words, k=40_000))
def batches():
    for _ in range(2):
        starts = [rng.randrange(len(text) - 4000) for _ in range(6000)]
        yield pa.record_batch({"doc_id": pa.array(range(6000)), "text": pa.array([text[s : s + 4000] for s in starts])})

rows = 0
for found in _profiles(5, 80)(batches()):
    rows += found.num_rows
del found
after = held()
release_unused()
print(rows, after - held())
"""


def test_a_finished_task_leaves_no_unused_memory_reserved():
    path = os.pathsep.join(sys.path)
    done = subprocess.run([sys.executable, "-c", TASK], env=os.environ | {"PYTHONPATH": path}, capture_output=True, text=True, check=True)
    rows, unused = done.stdout.split()
    assert rows == "12000" and float(unused) < 10


def test_marks_of_benchmark_shingles_follow_their_number():
    rng = random.Random(6)
    texts = [" ".join(str(rng.randrange(999)) for _ in range(30)) for _ in range(200)]
    index = Items(texts, 5)
    assert len(index.marked) <= 128 * len(index.known) + 2
    assert index.shared(index.known).tolist() == list(range(len(index.known)))
    assert not len(index.shared(index.known + 1))
    assert not len(Items([], 5).shared(index.known))
