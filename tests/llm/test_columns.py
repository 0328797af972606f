"""Operators return a caller's columns unchanged, whatever they are called."""

import pytest

from loglens.llm import mixing, neardup, periodic, quality, secrets
from tests.llm.rows import HELPER_NAMES, documents, prose


@pytest.mark.parametrize(
    "operator",
    [
        quality.keep_good_documents,
        neardup.drop_near_duplicates,
        secrets.redact_secrets,
        mixing.mix_documents,
        periodic.collapse_runs,
    ],
)
def test_extra_columns_come_back_unchanged(spark, operator):
    # The password is made up for the test.
    docs = documents(spark, [(i, prose(i, 40) + " password = hunter2hunter2", "a") for i in range(1, 9)])
    result = operator(docs)
    assert result.schema.names == docs.schema.names
    rows = result.collect()
    assert rows and all(r[name] == f"kept {name}" for r in rows for name in HELPER_NAMES)
