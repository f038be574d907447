"""The corpus operators on workers that can't import this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import os, sys
sys.path.insert(0, os.environ["PACKAGE_ROOT"])  # the driver's alone
from ionospark.llm import hashing, jaccard, maxent, words, token_counts
from ionospark.session import build_session
spark = build_session("local[2]", 2)

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(found=importlib.util.find_spec("ionospark") is not None)

assert not spark.range(1).mapInPandas(importable, "id long, found boolean").first().found
spec = words.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
docs = spark.createDataFrame([(i, "one two three four five six seven", True) for i in range(3)],
                             "doc_id long, text string, learn boolean")
assert [r[0] for r in docs.select(token_counts.token_count("text", spec)).collect()] == [7, 7, 7]
assert {r.component_id for r in jaccard.similar_groups(docs).collect()} == {0}
assert maxent.score_texts(docs, "learn").count() == 3
print("all ran")
"""


def test_workers_need_no_installed_copy(tmp_path):
    root = Path(__file__).resolve().parents[2]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PACKAGE_ROOT": str(root)}
    script = tmp_path / "job.py"
    script.write_text(SCRIPT)
    ran = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "all ran" in ran.stdout, ran.stderr[-3000:]
