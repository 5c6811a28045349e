import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, rep string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with extra columns whose names the operators use themselves."""
    def make(texts, langs=None):
        rows = [(i, t, langs[k] if langs else None, None, None, None, "x")
                for k, (i, t) in enumerate(texts.items() if isinstance(texts, dict) else enumerate(texts))]
        return spark.createDataFrame(rows, DOCS).repartition(3)
    return make

