"""Small graphs written as text."""


def edges_of(spark, text, weighted=True):
    rows = [tuple(int(x) for x in t.split()) for t in text.split(",") if t.strip()]
    if weighted:
        return spark.createDataFrame(rows, "src long, dst long, weight long")
    return spark.createDataFrame([r[:2] for r in rows], "src long, dst long")
