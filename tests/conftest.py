import pytest
from pyspark.sql.classic.dataframe import DataFrame

from closebook import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Each job runs on several datasets, so a larger cache lets it reuse its generated code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        # Use several partitions even for tiny inputs, to test logic across partition boundaries.
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "published")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during a test."""
    plans = []

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )
    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint)
    )
    return plans
