import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def awkward(spark):
    return with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
