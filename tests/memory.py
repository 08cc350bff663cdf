"""Measure the peak Python and NumPy memory usage of a function call."""

import tracemalloc


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
