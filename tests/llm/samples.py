"""Small document rows for the tests. All texts are made up."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string"

ODD_TEXTS = [None, "", " \t\n", "one", "One  two", "onetwo", "ünï çode über-lang", "x" * 5000, "word " * 9000, "it's <|endoftext|> the end!", "日本語 テスト"]


def documents(spark, rows):
    """rows: (doc_id, text) or (doc_id, text, source); adds the other columns, one of which clashes with an operator's."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else "s", None, "own") for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def odd_documents(spark):
    rows = [(i, text, "s" if i % 3 else None) for i, text in enumerate(ODD_TEXTS)]
    return documents(spark, [*rows, rows[3], rows[3], (None, "one"), (None, None)])
