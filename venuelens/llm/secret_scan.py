"""Find secrets in documents and drop false alarms with a random forest.

Candidates are the values given to names that hold a secret word, whatever their
length and characters, and all long runs of letters, digits and key characters.
A forest trained on labelled findings judges it by its length, its
changes between kinds of characters, how much of it dictionary words cover, the
path it stands under and the words around it.

Null and empty texts have no candidates. Equal candidates are judged one by
one; nth counts a text's candidates from 0. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
DICTIONARY_WORDS = 300
#: Labelled findings that training uses at most.
MOST_FINDINGS = 32_000

SECRET_WORDS = r"((?i)token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer)"
#: A name with a secret word in it, and the sign that gives it a value.
NAMED = rf"(?=[A-Za-z0-9+/_\-]*?{SECRET_WORDS})[A-Za-z0-9+/_\-]++(?:[ .](?i:key))?+[\"'`]?+(?:[ \t]++={{2,3}}|[ \t]*+(?:=>|:=|[:=]))(?![:=])[ \t]*+"
#: A value in quotes, or else up to the next white space or quote.
VALUE = r"(?:([\"'`])[^\n]*?(?<!\\)\2|[\"'`]?+[^\s\"'`]*[^\s\"'`,;])"
CANDIDATE = rf"(?<![A-Za-z0-9+/_=\-])(?:{NAMED}{VALUE}|[A-Za-z0-9+/_=\-]{{16,}}+)"
#: What stands before the value within a candidate.
LEAD = rf"^(?:{NAMED}[\"'`]?|[A-Za-z0-9+/_\-]++=(?=[A-Za-z0-9+/_=\-]{{16}}))"
HARMLESS_WORDS = r"(?i)(commit|revision|checksum|digest|sha\d*|md5|uuid|request|order|card|phone|isbn|build|version|http|www)"
HARMLESS_PATHS = r"(?i)(test|example|sample|fixture|mock|lock|docs?/)"
FEATURES = ["length", "changes", "digits", "upper", "variety", "covered", "safe_path", "secret_word", "harmless_word", "assigned", "quoted"]


def candidates(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, nth, value, path, and the text before and after every candidate."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", F.col(path).cast("string").alias("path"), F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("matches"), F.split(text, CANDIDATE).alias("gaps"))
    around = F.transform(
        "matches",
        lambda match, i: F.struct(
            match.alias("match"),
            F.right(F.get("gaps", i), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get("gaps", i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        ),
    )
    rows = found.select("doc_id", "path", F.posexplode(around).alias("nth", "found")).select("doc_id", "nth", "path", "found.*")
    rows = rows.withColumn("lead", F.regexp_extract("match", LEAD, 0)).withColumn("value", F.expr("substring(match, length(lead) + 1)"))
    quote = F.when(F.right("lead", F.lit(1)).isin("\"", "'", "`") & F.endswith("value", F.right("lead", F.lit(1))), F.right("lead", F.lit(1))).otherwise("")
    return rows.withColumn("quote", quote).select(
        "doc_id",
        "nth",
        "path",
        F.expr("left(value, length(value) - length(quote))").alias("value"),
        F.right(F.concat("before", "lead"), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.concat("quote", "after"), F.lit(CONTEXT_CHARS)).alias("after"),
    ).where("value != ''")


def common_words(findings: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words around labelled findings, longest first."""
    words = findings.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\p{L}{3,}"), 0)).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return sorted((row.word for row in top.collect()), key=lambda word: (-len(word), word))


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Findings with the numbers that the forest looks at."""
    value, size = F.col("value"), F.length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    left = F.regexp_replace(F.lower(value), "|".join(dictionary) or "$^", "")
    before = F.coalesce("before", F.lit(""))
    flags = {
        "safe_path": F.coalesce("path", F.lit("")).rlike(HARMLESS_PATHS),
        "secret_word": before.rlike(SECRET_WORDS + r"\w*\W*$"),
        "harmless_word": before.rlike(HARMLESS_WORDS + r"\W*$"),
        "assigned": before.rlike(r"[:=]\s*[\"']?$"),
        "quoted": before.rlike("[\"']$"),
    }
    numbers = {
        "length": size,
        "changes": (F.length(kinds) - 1) / size,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
        "upper": F.length(F.regexp_replace(value, "[^A-Z]", "")) / size,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "covered": 1 - F.length(left) / size,
    }
    return findings.withColumns({name: column.cast("double") for name, column in (numbers | flags).items()})


def train(findings: DataFrame, trees: int = 20, depth: int = 6) -> tuple[RandomForestClassificationModel, list[str]]:
    """A forest, and its dictionary, from findings (value, path, before, after, is_secret)."""
    findings = findings.orderBy(F.xxhash64("value", "before", "after")).limit(MOST_FINDINGS)
    dictionary = common_words(findings)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings, dictionary))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    return forest.fit(rows.withColumn("label", F.col("is_secret").cast("double"))), dictionary


def score(findings: DataFrame, model: RandomForestClassificationModel, dictionary: list[str]) -> DataFrame:
    """Findings with score, the forest's share of votes for a secret."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings, dictionary))
    judged = model.transform(rows)
    return judged.select(*findings.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, labelled: DataFrame, path: str = "source", least_score: float = 0.5) -> DataFrame:
    """doc_id, nth, value and score of every candidate that the forest takes for a secret.

    Without labelled findings of both kinds there is nothing to learn from; every
    candidate is then reported, with a null score.
    """
    found = candidates(docs, path)
    if labelled.select("is_secret").distinct().count() < 2:
        return found.select("doc_id", "nth", "value", F.lit(None).cast("double").alias("score"))
    model, dictionary = train(labelled)
    return score(found, model, dictionary).where(F.col("score") >= least_score).select("doc_id", "nth", "value", "score")
