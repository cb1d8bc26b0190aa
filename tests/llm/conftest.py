import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "id long, row string, shard int, size long, fingerprint string, tokens int, toxic int, features string, spans string"
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls everywhere, empty, repeated and very long texts, and columns whose
    names the operators use themselves."""
    texts = [
        (1, "the cat sat on the mat with a hat", "en", "a"),
        (1, "the cat sat on the mat with a hat", "en", "a"),
        (2, "the cat sat on the mat with a hat", "en", "b"),
        (3, None, None, None),
        (4, "", "en", "a"),
        (None, "der Hund und die Katze", "de", None),
        (5, "1234 5678 !!!", None, "b"),
        (6, "le chat est sur la table " * 20_000, "fr", "b"),
        (7, "x" * 50_000, "en", "a"),
        (8, " \t\n ", "es", "c"),
    ]
    rows = [(i, t, lang, s, None if t is None else len(t), 9, "r", 3, 1, "f", 2, 1, "g", "h") for i, t, lang, s in texts]
    return spark.createDataFrame(rows, SCHEMA)
