import os
from pathlib import Path
from uuid import uuid4

import pytest

from certkeep.session import build_session
from certkeep.sources.tables import Tables
from tests.samples import generate_random_tables, write_tables
from tests.shuffles import iter_shuffle_row_counts


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_random_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_with(tmp_path_factory):
    """Return a factory that builds an input folder from row lists; omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("input"), **rows_by_table
    )


@pytest.fixture
def tables_with(spark, folder_with):
    return lambda **rows_by_table: Tables.read(spark, folder_with(**rows_by_table))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def spark_jobs_of(spark):
    """Return a function that counts the Spark jobs triggered by a callable."""

    def count_jobs(func) -> int:
        sc, job_group = spark.sparkContext, uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            func()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    return count_jobs


@pytest.fixture
def shuffles(spark, configure, monkeypatch) -> list[int]:
    """Record the row count of each shuffle triggered by a test's writes, checkpoints and counts.

    The broadcast threshold is lowered so that query plans match those of a much larger input.
    """
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "1k",
        }
    )
    row_counts, df_class = [0], type(spark.range(0))

    def instrument(action):
        def wrapper(df):
            df_copy = df.select("*")
            df_copy._jdf.collect()
            row_counts.extend(
                iter_shuffle_row_counts(df_copy._jdf.queryExecution().executedPlan())
            )
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(instrument(df_class.write.fget)))
    for name in ("checkpoint", "count"):
        monkeypatch.setattr(df_class, name, instrument(getattr(df_class, name)))
    return row_counts
