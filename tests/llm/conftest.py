import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: null, empty and long texts, ties, repeated rows and columns with clashing names."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rows = [
        (1, None, None, None, 0.5),
        (2, "", "en", "a", 0.5),
        (3, " \n\t ", "en", "a", None),
        (4, words, "en", "a", 0.5),
        (4, words, "en", "a", 0.5),
        (5, words, "en", None, 0.5),
        (6, (words + ".\n") * 3000, "de", "b", 0.5),
        (7, "7" * 20000, "de", "b", 0.5),
        (8, "Ünïcödé 東京 🙂 text!", None, "c", 0.5),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")
