import os

# OpenBLAS thread contention stalls the NumPy reference fits on a busy machine.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
