"""Small test corpora. All text, names, numbers and credentials here are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' temporary columns, plus two that need quoting.
CLASHING_COLUMNS = (
    "key id hash count weight size rank name votes place words band a.b c`d".split()
)

_SYLLABLES = "ka lo mi ne pu ra si to vé zü".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words from a vocabulary of about 11,000."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_edge_case_rows(
    text: str, first_id: int = 1000
) -> list[tuple[int | None, str | None]]:
    """Build rows of null, blank and very long text, plus ``text`` with duplicate, null and max IDs."""
    long_text = " ".join(random_words(random.Random(first_id), 200_000))
    texts = [None, "", " \n\t ", "x" * 50_000, f"{long_text} {text}", "🌲\x00é"]
    duplicate_row = (first_id - 1, text)
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, text),
        (2**63 - 1, text),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], **columns: list
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, including ``CLASHING_COLUMNS``."""
    rows = list(rows)
    texts = [text for _, text in rows]
    string_columns = {
        "lang": ["xx"] * len(rows),
        "source": [None] * len(rows),
        **columns,
    }
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in string_columns.items()
        },
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def assert_columns_preserved(result_df: DataFrame) -> list:
    """Assert that the ``CLASHING_COLUMNS`` values are unchanged and return the collected rows."""
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def to_multiset(rows: Iterable, *columns: str) -> Counter:
    """Return the given columns of the rows as a multiset of tuples."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def read_sample_table(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*[table[name].to_pylist() for name in columns]))
