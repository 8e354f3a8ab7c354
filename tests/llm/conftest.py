import pytest

DOCS = "doc_id long, text string, lang string, source string, shard int"
# Made up for the tests: NULLs, empty and repeated texts, repeated rows, and an extra column
# whose name an operator adds itself.
ODD = [
    (1, "The cat sat on the mat. It was a good day for the cat and the mat.", "en", "a", 7),
    (2, None, None, None, 7), (3, "", "en", "a", 7), (None, "no id here", "en", None, 7),
    (5, "Same words as ever in this text", "en", "b", 7), (5, "Same words as ever in this text", "en", "b", 7),
    (6, "same WORDS as ever\tin this text", "de", "b", 7), (7, "\n \t", None, "b", 7),
    (8, "word " * 9000, "en", "c", 7), (9, "🐾 # % née 12", "fr", "c", 7),
]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).coalesce(2)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCS)
