import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """
    kept score size copies rank range row row_key result verdict n_words n_tokens lang_pred languages
    length ids piece node content label value
""".split()


@pytest.fixture(scope="session")
def texts(table):
    """Return a factory that builds a documents DataFrame with sequential IDs starting at 0."""
    return lambda values: table("doc_id long, text string", enumerate(values))


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` in several partitions, adding every conflicting column and one with a dotted name."""
    docs = table(DOCUMENT_SCHEMA, EDGE_CASE_ROWS).repartition(3)
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], lit("mine"))
    ).checkpoint()


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.where("doc_id > 1e18")


@pytest.fixture(scope="session", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)
