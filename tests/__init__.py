import os

# Tests run jobs concurrently, so multithreaded eigensolvers would oversubscribe the CPU.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
