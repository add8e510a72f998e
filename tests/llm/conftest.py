import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Columns of the same names as the operators use inside.
    T.StructField("id", T.StringType()), T.StructField("print", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or from (id, text, lang, source) rows."""
    def make(rows):
        rows = [(i, r, "en", "web") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, la, s, None if t is None else len(t), "x", "y") for i, t, la, s in rows],
                                     DOCUMENTS)
    return make
