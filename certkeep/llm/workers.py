"""Environment settings for the Python workers that run NumPy and Arrow code."""

from pyspark.sql import SparkSession

TUNE_WORKERS_KEY = "spark.certkeep.tuneWorkers"

_WORKER_ENV = {
    # Temporary arrays live for milliseconds. Mapping new pages for each costs more than the
    # computation itself, especially on VMs, so NumPy and Arrow reuse one heap of regular pages.
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(256 << 20),
    # Spark already runs one task per core.
    "TOKENIZERS_PARALLELISM": "false",
}


def configure_python_workers(spark: SparkSession) -> None:
    """Apply the worker environment to all Python functions this application plans from now on.

    Override an individual variable through ``spark.executorEnv``, or disable all of them by setting
    the ``TUNE_WORKERS_KEY`` config to false.
    """
    if spark.conf.get(TUNE_WORKERS_KEY, "true").lower() == "true":
        for name, value in _WORKER_ENV.items():
            spark.sparkContext.environment.setdefault(name, value)
