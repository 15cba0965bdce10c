"""Test that task code is serialized by value, so it runs on executors without the library installed."""

import pickle
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from graftwood.llm import jobs


@pytest.mark.parametrize("job", [jobs.page_texts, jobs.near_duplicate_groups])
def test_sorted_run_merge_tasks_do_not_reference_core_modules(
    spark, tiny, monkeypatch, job
):
    pickled_modules = set()
    original_reducer = cloudpickle.Pickler.reducer_override

    def record_module(pickler, obj):
        pickled_modules.add(str(getattr(obj, "__module__", "")))
        return original_reducer(pickler, obj)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", record_module)
    job(spark, tiny)
    assert {
        module.split(".")[1]
        for module in pickled_modules
        if module.startswith("graftwood.")
    } == {"llm"}


def test_broadcast_encoder_works_without_library_installed(spark, tiny, monkeypatch):
    broadcast_payloads = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_payloads.append(pickle.dumps(value)),
    )
    jobs.packed_pieces(spark, tiny)
    worker_script = "import pickle, sys; sys.modules['graftwood'] = None; pickle.load(sys.stdin.buffer).encode([b'a word'])"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=broadcast_payloads[0],
        check=True,
        timeout=120,
    )
