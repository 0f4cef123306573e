import pytest

from edgeloom.session import stored


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts with the odd rows that every operator has to bear."""
    long = " ".join(f"word{i % 997} and{i % 13}" for i in range(30_000))
    plain = " ".join(f"common{i % 40} thing{i}" for i in range(60))
    near = plain.replace("thing30", "other30")
    rows = [(1, plain, "a"), (2, plain, "a"), (3, near, None), (4, None, "b"), (5, "", "b"), (6, long, "a"), (7, "one two", "c"), (8, "One TWO", "c"), (9, " \n\t", "a"), (None, "lost id", "a"), (1, "another text", "b")]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, source string"), "test-documents").selectExpr("*", "'x' as score", "1 as shard", "2 as row")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
