import subprocess
import sys

from pyspark import cloudpickle

from chainsift.llm.near_duplicates import SimilarityConfig

WORKER_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["chainsift"] = None
print(len(pickle.load(sys.stdin.buffer)(pyarrow.array(["a b"]))[0]))
"""


def test_pickled_kernel_runs_without_package_installed():
    pickled_kernel = cloudpickle.dumps(SimilarityConfig(bands=7).buckets)
    result = subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT], input=pickled_kernel, capture_output=True
    )
    assert (result.stdout.strip(), result.stderr) == (b"7", b"")
