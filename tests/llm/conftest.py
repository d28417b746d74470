"""Document fixtures for the corpus operator tests. All text is synthetic."""

import pytest

from tests.llm.models import generate_text

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "word bits rank row document spans size block bucket node label kept digest offset position a.b".split()

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, generate_text(4, 60), "en", "web"),
    (4, generate_text(4, 60), "en", "web"),
    (5, generate_text(4, 60).upper(), "en", "books"),
    (None, generate_text(6, 70), "de", "web"),
    (7, generate_text(7, 30_000), "en", "books"),
    (8, "x" * 5_000, "en", "web"),
    (-(2**63), "Ünï 😀 a b İ ß\x00", "fr", "Über"),
    (2**63 - 1, "one two three", "en", "web"),
]


@pytest.fixture
def texts(frame):
    """Return a function that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: frame("doc_id long, text string", *rows)


@pytest.fixture
def odd_rows():
    """Return edge-case (doc_id, text) pairs: null, empty and very long text, a duplicate row, null and extreme ids."""
    return [row[:2] for row in EDGE_CASE_ROWS]


@pytest.fixture
def odd_documents(frame):
    """Return the edge-case rows as a DataFrame, including null metadata values and conflicting column names."""
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema = (
        f"doc_id long, text string, lang string, source string, {extra_columns_ddl}"
    )
    return frame(schema, *((*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir):
    """Return the collected rows of the sample corpus."""
    return spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
