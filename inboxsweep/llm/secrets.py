"""Secrets in texts: mixed strings, of which a random forest removes the false positives.

Candidates are runs of characters that keys and tokens are made of, with a digit or a capital
after a small letter: of 16 or more characters anywhere, of any length after ``=`` or ``:``.  An
equals sign belongs to a candidate only as padding at its end.  The forest learns from labelled findings and judges each candidate
by its length, the changes between kinds of characters along it, how much of it ordinary words
cover, whether it is part of a path or address, and the words and signs before it.

Null and empty texts have no candidates.  Spans are in code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxsweep.llm.common import each_match, matches

SIGNS = "A-Za-z0-9+/_.-"
ASSIGNMENT = r"[=:]>?[ \t]{0,8}[\"']?"
PADDING = rf"(?:={{1,2}}+(?![{SIGNS}]|[\"'][A-Za-z0-9]))?+"
CANDIDATE = rf"(?<![{SIGNS}])(?=[{SIGNS}]*?(?:[0-9]|[a-z][A-Z]))(?:[{SIGNS}]{{16,}}+|(?<={ASSIGNMENT})[{SIGNS}]++){PADDING}"

#: Characters before a candidate that the forest sees.
NEIGHBOURHOOD = 40

#: Ordinary words that names, paths and placeholders are made of.
WORDS = """
about access account action address admin agent alpha android apache assets audio auth backup base beta blog book
branch build button cache cell center change chapter chart check class click client cloud code color column commit
common config content context control copy count create custom data date debug default delete demo design detail
device dialog dist doc document domain download draft edit email entity entry error event example export feature
field file filter final first font footer form format frame function gallery general get global graph group handler
header home host html http image import index info inner input install item java json label language large layout
level library license light link list local log login main manager media member menu message meta method mobile
model module name network new node note number object offline option order output package page panel param parent
part password path photo placeholder plugin post prefix preview print private process product profile project public
query random read record release remote report request reset resource response result return root row sample schema
screen script search second secret section select server service session set setting simple size small source src
static status store string style support system table target task team template test text theme thumb time title
token tool type update upload url user util value version video view web widget window word work world your
""".split()

SECRET_WORDS = r"(?i)(secret|token|password|passwd|pwd|api.?key|apikey|private.?key|access.?key|credential|auth|bearer)[^\n]{0,12}$"
OTHER_WORDS = r"(?i)(commit|sha\d*|md5|hash|checksum|digest|etag|uuid|guid|revision|version|integrity|isbn|id|path|file|see)[\"'\s:=#(]{0,4}$"


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, start, end, value, before, after)`` of each string that may be a secret."""
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(text.rlike(CANDIDATE))
    return each_match(rows.withColumn("found", matches(text, CANDIDATE)), NEIGHBOURHOOD, 4).withColumnRenamed("span", "value")


def features() -> dict[str, Column]:
    """What the forest knows of a candidate."""
    value, before = F.col("value"), F.col("before")
    length = F.length(value)

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(sorted(WORDS, key=len, reverse=True)), ""))
    return {
        "length": F.least(length, F.lit(200)).cast("double"),
        "letter_to_digit": share(r"[A-Za-z](?=[0-9])"),
        "digit_to_letter": share(r"[0-9](?=[A-Za-z])"),
        "small_to_capital": share(r"[a-z](?=[A-Z])"),
        "capital_to_small": share(r"[A-Z](?=[a-z])"),
        "consonant_to_vowel": share(r"(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "digits": share("[0-9]"),
        "hex": value.rlike("(?i)^[0-9a-f]+$").cast("double"),
        "repeated": share(r"(.)(?=\1)"),
        "covered": 1 - uncovered / length,
        "slashes": share("/"),
        "joints": share("[._-]"),
        "in_address": (before.rlike(r"(://|www\.)\S*$") | value.rlike(r"\.(com|org|net|html?|js|css|png|jpe?g|py|java|json)\b")).cast("double"),
        "assigned": before.rlike(f"{ASSIGNMENT}$").cast("double"),
        "quoted": (before.rlike("[\"']$") & F.col("after").rlike("^[\"']")).cast("double"),
        "secret_word": before.rlike(SECRET_WORDS).cast("double"),
        "other_word": before.rlike(OTHER_WORDS).cast("double"),
    }


def _assembled(found: DataFrame) -> DataFrame:
    known = features()
    return VectorAssembler(inputCols=list(known), outputCol="features").transform(found.withColumns(known)).drop(*known)


def train(labelled: DataFrame, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel | None:
    """A forest from ``labelled`` findings: texts with one candidate each, and ``is_secret``.  None without findings."""
    if labelled.isEmpty():
        return None
    rows = labelled.select(F.struct("text", F.col("is_secret").cast("double").alias("label")).alias("row"))
    found = candidates(rows.select(F.col("row.label").alias("label"), F.col("row.text").alias("text")), id_col="label")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, labelCol="id").fit(_assembled(found))


def scan(docs: DataFrame, model: RandomForestClassificationModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, start, end, value, likely)`` of each candidate, with the forest's probability of a secret: 0 without a forest."""
    if model is None:
        return candidates(docs, id_col, text_col).select("id", "start", "end", "value", F.lit(0.0).alias("likely"))
    judged = model.transform(_assembled(candidates(docs, id_col, text_col)))
    return judged.select("id", "start", "end", "value", vector_to_array("probability")[1].alias("likely"))
