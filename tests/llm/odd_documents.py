"""Small documents made up for the tests, with odd rows and clashing columns."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, id string, size string, content string"


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(120), prose(40)
    near = base.split(" ")
    near[60] = "changed"
    repeated = [base, base, base.replace(" ", "\n", 5), base.upper(), " ".join(near), prose(30) + passage, passage + prose(25)]
    odd = [None, "", " \t\n", "one", "ONE", "one two", "a" * 400, "<|endoftext|> x<|endoftext|>", "a  b  c　d\x1ce", "日本語 é Σ", prose(9000)]
    return repeated + odd + [prose(rng.randint(1, 200)) for _ in range(20)] + [passage]


def documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(3 * k + 1, t, "x", None, "y") for k, t in enumerate(texts())], SCHEMA).repartition(3)


def text_by_id() -> dict[int, str]:
    return {3 * k + 1: t or "" for k, t in enumerate(texts())}


def none(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
