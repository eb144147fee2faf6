"""Secrets in texts: candidate strings, with false positives removed by a random forest.

Long runs of letters, digits and signs are candidates, and so are shorter
values assigned to a password, secret or token.  A forest judges each by
its length, changes between kinds of characters, coverage by dictionary words,
whether it belongs to a path, and the words around it.  It learns from strings
planted in stretches of the corpus, whose labels are known: random values where
credentials stand, and the same values, or plain words, where they are harmless.
Everything runs as DataFrame functions and ``pyspark.ml``.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm.common import bounded_sample, read_table, written

# An equals sign ends a candidate unless it pads its end, so that "token=..." gives the value alone.
# The first look back in each pattern is quick and rules out most places.
LONG_RUN = r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}+={0,2}"
ASSIGNED_VALUE = (r"""(?<=[=:"' ])(?<=[=:][ ]{0,2}["']?)(?<=(?i:passw(?:or)?d|pwd|secret|token)["']?[ ]{0,2}[=:][ ]{0,2}["']?)"""
                  r"""[^\s"'=:,;<>()]{8,}+""")
CANDIDATE = f"{LONG_RUN}|{ASSIGNED_VALUE}"
BEFORE_CHARS, AFTER_CHARS = 48, 24
FEATURES = ("length", "changes", "digits", "dictionary", "path", "credential_word", "named", "assigned", "harmless_word")
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|auth|credential|private|access.?key)"
HARMLESS_WORDS = r"(?i)(example|sample|dummy|sha-?1|sha-?256|md5|commit|checksum|digest|uuid|revision)"
# The credential word is in the name right before the finding.
NAMED = CREDENTIAL_WORDS + r"""[\w\-]*["']?[\s=:]*(bearer\s+)?["']?$"""
ASSIGNED = r"""[=:]\s*["']?$"""
# The dictionary holds every word with this share of all words, which are 5,000 at most.
WORD_SHARE = 1 / 5_000
# Documents that lend a stretch of text to four planted strings each.
TRAINING_DOCS = 5_000
# Where secrets stand, and where strings that look alike are harmless.
SECRET_FORMS = ('token = "{}"', "token={}", "password: {}", "api_key={}", "Authorization: Bearer {}", "secret_key: '{}'",
                "export ACCESS_TOKEN={}", '"client_secret": "{}"', "--auth-token {}", "the private key {}", 'db_passwd = "{}"')
HARMLESS_FORMS = ("commit {}", "sha256: {}", 'checksum = "{}"', "revision {}", 'etag: "{}"', 'id = "{}"', "digest={}",
                  "https://files.example.org/media/{}", "/var/cache/objects/{}", 'integrity="{}"', "build {}", "session_id={}")


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``place`` (0 for a text's first), ``finding`` and the text ``before`` and ``after`` it.

    Null and empty texts have none; equal rows give equal findings.
    """
    around = F.split(F.col(text), CANDIDATE)
    found = F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0))
    listed = F.transform("found", lambda x, i: F.struct(
        i.alias("place"), x.alias("finding"),
        # A neighbour may itself be a candidate, such as the long name of a setting.
        F.right(F.concat(F.when(i > 0, F.get("found", i - 1)).otherwise(""), F.get("around", i)),
                F.lit(BEFORE_CHARS)).alias("before"),
        F.left(F.concat(F.get("around", i + 1), F.coalesce(F.get("found", i + 1), F.lit(""))),
               F.lit(AFTER_CHARS)).alias("after")))
    rows = docs.where(F.col(text).rlike(CANDIDATE)).select(
        F.col(doc_id).alias("doc_id"), found.alias("found"), around.alias("around"))
    return rows.select("doc_id", F.explode(listed).alias("c")).select("doc_id", "c.*")


def common_words(docs: DataFrame, text: str = "text", share: float = WORD_SHARE) -> list[str]:
    """The words of 4 to 10 letters that make up at least ``share`` of all such words, counted over all texts."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[^a-z]+")).alias("word")).where(F.length("word").between(4, 10))
    counts = written(words.groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r.word for r in counts.where(F.col("count") >= share * total).orderBy("word").collect()]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the columns of ``FEATURES``."""
    finding = F.col("finding")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(finding, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    listed = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"

    def share(rest: Column) -> Column:
        return 1 - F.length(rest) / F.length(finding)

    def matches(column: str, pattern: str) -> Column:
        return F.col(column).rlike(pattern).cast("double")

    return findings.select(
        "*", F.length(finding).cast("double").alias("length"),
        ((F.length(kinds) - 1) / F.length(finding)).alias("changes"),
        share(F.regexp_replace(finding, "[0-9]", "")).alias("digits"),
        share(F.regexp_replace(F.lower(finding), listed, "")).alias("dictionary"),
        (finding.contains("/") & F.col("before").rlike(r"(://|[./\\~])$")).cast("double").alias("path"),
        matches("before", CREDENTIAL_WORDS).alias("credential_word"), matches("before", NAMED).alias("named"),
        matches("before", ASSIGNED).alias("assigned"),
        F.greatest(matches("before", HARMLESS_WORDS), matches("after", HARMLESS_WORDS)).alias("harmless_word"))


def planted_findings(docs: DataFrame, secret_forms: tuple[str, ...] = SECRET_FORMS, harmless_forms: tuple[str, ...] = HARMLESS_FORMS,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Findings with ``label``: strings made up from hashes and planted in a stretch of each document.

    Two of a document's four strings are secrets.  Null and empty texts take
    strings without a surrounding; equal rows take equal strings.
    """
    def number(salt: str, n: int | Column) -> Column:
        return F.pmod(F.xxhash64(doc_id, F.lit(salt)), F.lit(n) if isinstance(n, int) else n).cast("int")

    def value(salt: str) -> Column:
        digest = F.sha2(F.concat_ws(":", F.col(doc_id).cast("string"), F.lit(salt)), 256)
        mixed = F.regexp_replace(F.base64(F.unhex(digest)), "=+$", "")
        return F.get(F.array(F.left(digest, F.lit(32)), F.left(digest, F.lit(40)), digest, F.left(mixed, F.lit(20)), mixed,
                             F.regexp_replace(F.left(mixed, F.lit(36)), "[+/]", "x")), number(f"kind {salt}", 6))

    def plant(label: int, forms: tuple[str, ...], value: Column, salt: str) -> Column:
        return F.struct(F.lit(float(label)).alias("label"), value.alias("value"),
                        F.get(F.lit(list(forms)), number(f"form {salt}", len(forms))).alias("form"))

    words = F.filter(F.split(F.left(F.col(text), F.lit(2_000)), r"[^\p{L}]+"), lambda w: F.length(w) > 3)
    plain = F.concat_ws("_", F.lit("your"), F.slice(words, 1, 3), F.lit("value"))
    plants = F.explode(F.array(
        plant(1, secret_forms, value("a"), "a"), plant(1, secret_forms, value("b"), "b"),
        plant(0, harmless_forms, value("c"), "c"), plant(0, secret_forms + harmless_forms, plain, "d")))
    at = number("place", F.greatest(F.length(text), F.lit(1))) + 1
    planted = docs.select(plants.alias("plant"), F.coalesce(F.substring(F.col(text), at, F.lit(60)), F.lit("")).alias("before"),
                          F.coalesce(F.substring(F.col(text), at + 60, F.lit(40)), F.lit("")).alias("after"))
    planted = planted.select("plant", F.concat_ws(" ", "before", F.replace("plant.form", F.lit("{}"), "plant.value"), "after").alias("text"))
    # The stretch may hold findings of its own, whose label is not known.
    return candidates(planted, "plant", "text").withColumnRenamed("doc_id", "plant").where(
        F.col("finding").contains(F.col("plant.value")) | F.col("plant.value").contains(F.col("finding"))) \
        .select("plant.label", "place", "finding", "before", "after")


def fit_filter(labelled: DataFrame, trees: int = 30, depth: int = 6, seed: int = 42):
    """Forest fitted on findings with ``FEATURES`` and ``label``; None unless both labels occur."""
    if labelled.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, probabilityCol="forest_probability")
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled))


def secrets(findings: DataFrame, forest, threshold: float = 0.5) -> DataFrame:
    """Findings that the forest takes for secrets, with ``probability``; all of them, with null, without a forest."""
    if forest is None:
        return findings.withColumn("probability", F.lit(None).cast("double"))
    scored = forest.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings))
    return scored.withColumn("probability", vector_to_array("forest_probability")[1]).where(
        F.col("probability") >= threshold).drop("features", "forest_probability", "rawPrediction", "prediction")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents table, told by a forest that learned from strings planted in these documents.

    Candidates are few against the texts, so they are written before they are scored.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    dictionary = common_words(docs)
    planted = planted_findings(bounded_sample(docs, "doc_id", TRAINING_DOCS))
    # The forest reads its rows many times.
    planted = written(with_features(planted, dictionary), "planted-findings")
    findings = written(with_features(candidates(docs), dictionary), "secret-candidates")
    return secrets(findings, fit_filter(planted)).select(
        "doc_id", "place", "finding", "before", "probability")
