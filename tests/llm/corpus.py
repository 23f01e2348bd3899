"""Synthetic text generators and DataFrame helpers for the LLM tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or nt ea".split(),
    "bb": "sch ung ein keit ver lich ü ö pf tz ge be ch au ie zu".split(),
    "cc": "eau que ment é è oi eux ç ier ou le la aux ai on vi".split(),
    "dd": "ко ло ми на ст пр ов ен ра то ни ка ль ск ый ет".split(),
}


def generate_words(seed: object, count: int, language: str = "aa") -> list[str]:
    """Generate words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(f"{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def generate_prose(seed: object, count: int, language: str = "aa") -> str:
    """Format the output of ``generate_words`` as sentences."""
    words = generate_words(seed, count, language)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def replace_random_words(
    words: Sequence[str], seed: object, num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random positions replaced by new words."""
    positions = random.Random(f"{seed}").sample(range(len(words)), num_edits)
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def make_text_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    return make_df(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in names))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan has a node that runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "InArrow", "InPandas"))
