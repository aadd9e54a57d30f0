import pytest

DOCS = "doc_id long, text string, lang string, source string, size long, file string, root long"


@pytest.fixture()
def documents(spark):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, source)``, with further columns named like internal ones."""

    def make(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 7, "f", 9) for r in rows]
        return spark.createDataFrame(full, DOCS)

    return make
