import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
