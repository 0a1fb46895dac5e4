import os

import pytest


@pytest.fixture
def docs(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        rows = [(*r, None)[:3] for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return make


@pytest.fixture(params=["sf0.001", "odd"])
def data_folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
