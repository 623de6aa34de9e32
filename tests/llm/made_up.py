"""Helpers for building small test corpora. All words are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
COLLIDING_COLUMNS = "row unit node key first repeat document cut lines spans score kept block start `odd.name`".split()


class TextGenerator:
    """Generate reproducible random text from a set of syllables."""

    def __init__(
        self,
        seed: int = 0,
        syllables: str = "ba ke mi lo ru sen tar vo pli dun gra wes",
    ) -> None:
        self.random = random.Random(seed)
        self.syllables = syllables.split()

    def words(self, num_words: int) -> list[str]:
        return [
            "".join(self.random.choices(self.syllables, k=self.random.randint(2, 4)))
            for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def prose(self, num_sentences: int) -> str:
        return " ".join(
            self.text(self.random.randint(4, 12)).capitalize() + "."
            for _ in range(num_sentences)
        )

    def edited(self, text: str, num_edits: int) -> str:
        """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.text(1) + "x"
        return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose column name collisions."""
    df = (
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
        .coalesce(3)
        .checkpoint()
    )
    return df.selectExpr("*", *[f"'own' AS {name}" for name in COLLIDING_COLUMNS])


def preserves_source_columns(result_df: DataFrame, source_df: DataFrame) -> bool:
    """Return whether ``result_df`` has the columns and types of ``source_df``, with the extra columns unchanged."""
    passthrough_rows = result_df.selectExpr(*COLLIDING_COLUMNS).collect()
    return result_df.dtypes == source_df.dtypes and all(
        set(row) == {"own"} for row in passthrough_rows
    )
