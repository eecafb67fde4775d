"""Hashing runs of many lengths keeps one table of powers, not one for each length."""

import tracemalloc

import numpy as np

from martlake.llm.words import run_hashes


def test_one_table_serves_all_lengths():
    at = np.array([0])
    tracemalloc.start()
    try:
        for log_size in (17, 18, 19, 20, 21):
            run_hashes(np.ones(1 << log_size, np.uint64), at, at + 1)
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    table = 2 * 8 * (1 << 22)
    assert kept < 1.2 * table


def test_a_run_hashes_the_same_in_short_and_long_texts():
    run = np.arange(1, 9, dtype=np.uint64)
    long = np.concatenate([np.zeros(5000, np.uint64), run, np.zeros(70000, np.uint64)])
    short = run_hashes(run, np.array([0]), np.array([8]))
    assert run_hashes(long, np.array([5000]), np.array([5008])) == short
    assert run_hashes(run, np.array([0]), np.array([8])) == short
