"""Small test corpora. All texts are synthetic, mostly generated from random syllables."""

from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

SYLLABLES = {
    "north": "th sk vald ing or un fj ell grim ost".split(),
    "south": "ña qui ado lla es cio rro zu é ba".split(),
    "east": "ка ни то му ры ше ло да зе ви".split(),
}

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "document",
        "found",
        "node",
        "site",
        "line",
        "lines",
        "words",
        "seed",
        "place",
        "row",
        "count",
        "hash",
    ),
    *(
        "score",
        "spans",
        "family",
        "length",
        "offset",
        "sequence_id",
        "component_id",
        "removed_lines",
        "toxic",
        "_salt",
    ),
)


def prose(rng: Random, n_words: int, language: str = "north") -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows covering null, blank and very long texts, null ids, a duplicate row, and one id with two texts."""
    rng = Random(99)
    duplicate = (906, prose(rng, 50))
    return [
        *(
            (900, None),
            (901, ""),
            (902, " \t\r\n\f\v"),
            (903, "雨 🙂 İß\x00 é"),
            (904, "x" * 5_000),
        ),
        *(
            (905, prose(rng, long_text_words)),
            duplicate,
            duplicate,
            (907, prose(rng, 60)),
            (907, prose(rng, 45)),
        ),
        *((None, prose(rng, 40)), (None, None), (-5, "12 + 3")),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding ``n_chars`` and conflicting columns."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    df = (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumn("n_chars", length("text").cast("bigint"))
    )
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values of the given columns or SQL expressions."""
    return Counter(map(tuple, df.selectExpr(*columns).collect()))


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input's column names and types, and that the conflicting columns are unchanged."""
    assert result_df.dtypes == input_df.dtypes
    assert set(count_by_columns(result_df, *CONFLICTING_COLUMNS)) == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
