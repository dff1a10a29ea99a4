import pytest


@pytest.fixture(scope="session")
def docs(base_session):
    """Make a documents frame of (doc_id, text) rows, with a column whose name an operator might use."""
    def make(rows):
        return base_session.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    return make


@pytest.fixture(scope="session")
def base_session(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark
