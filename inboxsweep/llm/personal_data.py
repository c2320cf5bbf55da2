"""Personal data in texts: patterns with fixed checks, and a classifier trained by weak supervision.

Four kinds are found: email, ip, card and phone.  A span that matches its kind's pattern and passes
its check is always personal data.  Other spans that look like one (a national phone number, an
address written with "at", a card number with a wrong check digit) are judged by a classifier:

1. Labelers vote on every span, ``base`` ones included: formats, gazetteers (issuers, calling codes,
   top-level domains) and words in the neighbourhood.  Each may abstain.
2. Expectation-maximisation over how often each combination of votes occurs estimates how reliable
   each labeler is, and from that how likely each combination is personal data.
3. A logistic regression on votes and span features learns these likelihoods as weights.

What reaches the driver is one row per combination of votes.  Spans are in code points, ends
exclusive; matches are leftmost and don't overlap within a kind.  Null texts count as empty.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxsweep.llm.common import drop_ids, each_match, keep_ids, matches, stored

KINDS = ["email", "ip", "card", "phone"]

# Patterns start a match at the first character of a run, or where the last match ended, and never
# step back into it: the matches are those of the plain patterns, in time linear in the text.
LOCAL = "A-Za-z0-9._%+-"
BASE = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Spans that only look like a kind; cards of this sort are base matches that fail the check.
LIKE = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+().-])(?<![0-9+][\x20])(?:\([0-9]{2,5}\)\x20?|0[0-9]{1,4}[\x20/-]|[0-9]{3}[.-])[0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9])",
}

#: What a text must have for a kind's patterns to be tried.
HINTS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]|[0-9]{3}"}

#: Characters before and after a span that labelers see.
NEIGHBOURHOOD = 40

PERSONAL_WORDS = r"(?i)\b(call|phone|tel|mobile|fax|mail|contact|card|visa|address|telefon|handy|anruf|karte|teléfono|tarjeta|correo|téléphone|carte|courriel)\b"
OTHER_WORDS = r"(?i)\b(version|release|order|invoice|isbn|issn|doi|serial|part|item|ticket|sku|section|id|bestellung|rechnung|pedido|factura|commande|facture)\b"
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
CALLING_CODES = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
DOMAINS = r"(?i)\.(com|org|net|edu|gov|io|de|fr|es|uk|eu|info|at|ch)$"

#: Rounds of expectation-maximisation, and the share of spans taken as personal at first.
ROUNDS, PRIOR = 50, 0.7

#: Spans on which every labeler is taken to have been right beforehand; keeps few spans from turning votes around.
ANCHOR = 5.0


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, r"[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last of ``digits`` is the check digit of the others."""
    def add(total: Column, k: Column) -> Column:
        d = F.substring(F.reverse(digits), k, F.lit(1)).cast("int") * (F.lit(2) - k % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: str, span: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(span, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(span)).between(13, 19) & luhn(_digits(span))
    if kind == "phone":
        return F.length(_digits(span)).between(9, 15)
    return F.lit(True)


def _tag(kind: int, base: bool):
    return lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["span"].alias("span"), F.lit(base).alias("pattern"))


def spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, kind, start, end, span, before, after, base)``: every span that is or looks like personal data."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = []
    for number, kind in enumerate(KINDS):
        for base, pattern in ((True, BASE[kind]), (False, LIKE.get(kind))):
            if pattern:
                found = F.when(text.rlike(HINTS[kind]), matches(text, pattern)).otherwise(F.array())
                parts.append(F.transform(found, _tag(number, base)))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.concat(*parts).alias("found"))
    rows = each_match(rows, NEIGHBOURHOOD, NEIGHBOURHOOD)
    passes = F.lit(False)
    for number, kind in reversed(list(enumerate(KINDS))):
        passes = F.when(F.col("kind") == number, _passes(kind, F.col("span"))).otherwise(passes)
    rows = rows.select("id", "kind", "start", "end", "span", "pattern", "before", "after", (F.col("pattern") & passes).alias("base"))
    card = F.col("kind") == KINDS.index("card")
    return rows.where(F.col("base") | ~F.col("pattern") | card & F.length(_digits(F.col("span"))).between(13, 19)).drop("pattern")


def votes() -> dict[str, Column]:
    """Each labeler's vote on a span: 1 personal, -1 not, 0 no opinion."""
    kind, span, digits = F.col("kind"), F.col("span"), _digits(F.col("span"))
    near = F.concat_ws(" ", "before", "after")
    is_kind = {name: kind == number for number, name in enumerate(KINDS)}

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    known = (is_kind["card"] & digits.rlike(ISSUERS) | is_kind["phone"] & span.startswith("+") & digits.rlike(CALLING_CODES)
             | is_kind["email"] & span.rlike(DOMAINS))
    return {
        "format": vote(F.col("base"), is_kind["card"]),
        "gazetteer": vote(known, is_kind["card"] | is_kind["ip"] & span.rlike(r"^(0|127|255)\.")),
        "context": vote(near.rlike(PERSONAL_WORDS), near.rlike(OTHER_WORDS)),
        "repetition": vote(F.lit(False), digits.rlike(r"^([0-9])\1*$") | digits.rlike(r"0123456|1234567890")),
        "attached": vote(F.lit(False), F.col("before").rlike(r"[A-Za-z0-9_/=#]$") | F.col("after").rlike(r"^[A-Za-z0-9_/=]")),
    }


def reliabilities(combinations: list[tuple[tuple[int, ...], int]], rounds: int = ROUNDS, prior: float = PRIOR) -> list[float]:
    """How likely each combination of votes is personal data, by expectation-maximisation.

    ``combinations``: votes and how many spans have them.  Labelers are taken as independent given the truth.
    """
    likely = [min(0.95, max(0.05, prior + 0.2 * sum(v))) for v, _ in combinations]
    for _ in range(rounds):
        logs = []
        for truth in (0, 1):
            weight = [n * (p if truth else 1 - p) for (_, n), p in zip(combinations, likely, strict=True)]
            total, tables = sum(weight), []
            for labeler in range(len(combinations[0][0]) if combinations else 0):
                count = {-1: 0.5 if truth else ANCHOR, 0: 0.5, 1: ANCHOR if truth else 0.5}
                for (v, _), w in zip(combinations, weight, strict=True):
                    count[v[labeler]] += w
                tables.append({vote: math.log(c / (total + 1 + ANCHOR)) for vote, c in count.items()})
            logs.append([math.log(total + 1) + sum(t[x] for t, x in zip(tables, v, strict=True)) for v, _ in combinations])
        likely = [1 / (1 + math.exp(min(700, max(-700, no - yes)))) for no, yes in zip(*logs, strict=True)]
    return likely


def _features() -> dict[str, Column]:
    digits = F.length(_digits(F.col("span")))
    return {f"is_{k}": (F.col("kind") == n).cast("int") for n, k in enumerate(KINDS)} | {"grouped": F.col("span").rlike(r"[0-9][ ().-]+[0-9]").cast("int"), "digits": F.least(digits, F.lit(20))}


def classify(found: DataFrame) -> DataFrame:
    """``found``, the result of `spans`, with ``likely``: the classifier's probability of personal data."""
    by_vote, features = votes(), _features()
    names = [*by_vote, *features]
    marked = found.withColumns(by_vote | features)
    table = [r.asDict() for r in marked.groupBy(*names).count().collect()]  # at most a few thousand rows at any size
    seen: dict[tuple[int, ...], int] = {}
    for row in table:
        key = tuple(row[v] for v in by_vote)
        seen[key] = seen.get(key, 0) + row["count"]
    likely = dict(zip(seen, reliabilities(list(seen.items())), strict=True))
    if not table:
        return marked.withColumn("likely", F.lit(0.0)).drop(*names)
    examples = []
    for row in table:
        p = likely[tuple(row[v] for v in by_vote)]
        examples += [(*(float(row[n]) for n in names), float(y), row["count"] * w) for y, w in ((1, p), (0, 1 - p)) if w > 1e-6]
    rows = found.sparkSession.createDataFrame(examples, [*names, "label", "weight"]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, family="binomial").fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    score = F.lit(float(model.intercept))
    for name, weight in zip(names, model.coefficients.toArray().tolist(), strict=True):
        score = score + F.col(name) * F.lit(weight)
    return marked.withColumn("likely", 1 / (1 + F.exp(-score))).drop(*names)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.99) -> DataFrame:
    """``(id, kind, start, end, base)`` of all personal data: base spans, and others of probability ``least`` that touch none."""
    found = stored(spans(docs, id_col, text_col), "spans")
    judged = classify(found).where(F.col("base") | (F.col("likely") >= least))
    in_text = Window.partitionBy("id").orderBy("start")
    before = F.max(F.when(F.col("base"), F.col("end"))).over(in_text.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(in_text.rangeBetween(1, Window.unboundedFollowing))
    touched = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    return judged.withColumn("touched", touched).where(F.col("base") | ~F.col("touched")).select(
        "id", F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1).alias("kind"), "start", "end", "base")


def _listed(found: DataFrame) -> DataFrame:
    """All spans of each text in one row, by kind as in ``KINDS`` and then by start."""
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(number.alias("number"), "start", "end", "kind", "base"))).alias("all"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets, such as ``[EMAIL]``.

    Of spans that overlap, the first is named and all are removed.  Other texts stay as they are, and
    so do those of rows without an id.  Each id may have one text only.
    """
    found = _listed(personal_data(docs, id_col, text_col)).select(F.col("id").alias("redacted_id"), F.array_sort(
        F.transform("all", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("redacted_spans"))
    text = F.col(text_col)

    def cut(out: Column, s: Column) -> Column:
        apart = s["start"] >= out["end"]
        added = F.concat(F.substring(text, out["end"] + 1, s["start"] - out["end"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(out["end"], s["end"]).alias("end"), F.when(apart, F.concat(out["parts"], F.array(added))).otherwise(out["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    new = F.aggregate("redacted_spans", start, cut, lambda out: F.concat(F.array_join(out["parts"], ""), F.substring(text, out["end"] + 1, F.length(text))))
    found = stored(found, "redactions")
    ids = stored(found.select(F.col("redacted_id").alias("id")).where("id is not null"), "redacted")
    some = keep_ids(docs, ids, id_col)  # the other texts needn't move
    changed = some.join(found, some[id_col] == found["redacted_id"]).select(*(new.alias(c) if c == text_col else some[c] for c in docs.columns))
    return drop_ids(docs, ids, id_col).unionByName(changed)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and digests of the personal data in every document of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = _listed(personal_data(docs))
    base = F.filter(F.coalesce("all", F.array()), lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(written(F.col("all")), F.lit("")).alias("spans"))
