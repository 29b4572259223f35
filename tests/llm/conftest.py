import pytest
from pyspark.sql import types as T

# Rows made up for the tests: copies, near copies, blank, NULL and repeated rows.
BASE = " ".join(f"word{i}" for i in range(120))
LINES = [
    (1, BASE, "en", "a"),
    (2, BASE.upper(), "en", "a"),
    (3, BASE.replace("word60 ", "other "), "en", "b"),
    (4, "Quite short", "en", None),
    (5, None, None, "b"),
    (6, "", "fr", "b"),
    (7, " \n\t ", "fr", None),
    (8, "quite SHORT", "fr", "a"),
    (9, " ".join(f"thing{i}" for i in range(30_000)), "fr", "c"),
    (9, " ".join(f"thing{i}" for i in range(30_000)), "fr", "c"),
    (None, "nobody knows this one", None, "c"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd values and extra columns named like results."""
    schema = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("lang", T.StringType()),
            T.StructField("source", T.StringType()),
            *(T.StructField(c, T.StringType()) for c in ("size", "n_words", "component", "hash", "score", "row", "file")),
        ]
    )
    return spark.createDataFrame([(*row, *["x"] * 7) for row in LINES], schema)
