"""Edge-case fixtures that every corpus operator must handle."""

import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Rows with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    duplicate_text = generate_text("twice", 80)
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\r\n", None, None),
        (4, "12 34 !!", "en", "web"),
        (5, generate_text("long", 400_000), "en", "books"),
        (6, duplicate_text, "en", "web"),
        (6, duplicate_text, "en", "web"),
        (7, duplicate_text, None, None),
        (8, generate_text("one", 70), "en", "web"),
        (8, generate_text("other", 70, "fr"), "fr", "web"),
        (None, duplicate_text, "en", "web"),
        (None, None, None, None),
    ]


@pytest.fixture
def odd_docs(spark, odd_rows):
    return with_conflicting_columns(documents(spark, odd_rows))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
