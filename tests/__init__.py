"""The test suite."""

import os

# Starting Spark forks this process, after which OpenBLAS's threads can deadlock on large matrices.
os.environ["OPENBLAS_NUM_THREADS"] = "1"
