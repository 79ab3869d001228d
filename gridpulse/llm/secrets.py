"""Keys, tokens and passwords in texts, told from look-alikes by a random forest.

Anything long with digits in it may be a secret: so are addresses, numbers,
checksums and versions. Rules settle the plain cases: a known key format or
an assignment to a credential's name is a secret, the shape of an address or
number is not. These labelled findings and a set of made-up ones train a
forest on what they look like and on the words beside them, and the forest
judges all findings.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.session import fresh_dir
from gridpulse.sources.tables import table_path

# Labelled findings of each kind that the forest learns from; the mean size of the sample.
EXAMPLES_PER_LABEL = 5000
# Made-up findings of each kind that it learns from besides.
MADE_UP = 600
TREES, DEPTH = 30, 7
SHORTEST = 12
REDACTED = "[SECRET]"

# Names of credentials, and names of what looks like one.
CREDENTIAL = r"(?i)(passw|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer)"
# A credential's name up to the value assigned to it; not secretary, tokenizer, tokens or author.
ASSIGNMENT = (
    CREDENTIAL + r"(?!(?<=secret)ar|(?<=token)(?:i[sz]|s)|(?<=auth)or(?!i[sz]))"
    r"""[\w-]*+(?: key)?+[\\"'\]]*+\s*+(?::=|=>|={1,3}|:)\s*+(?:(?:bearer|basic)\s++)?+\\*+["'`]?+"""
)
# That value: to the closing quote or white space, without quotes to the next mark. Addresses, calls and further names are none.
ASSIGNED = (
    r"""(?![A-Za-z][\w+.-]*+://|[\w.]++\(|[\w.-]++["']?:\s)"""
    r"""((?:(?<=")[^"\s\x00-\x1f]+|(?<=')[^'\s\x00-\x1f]+|(?<!["'])[^\s\x00-\x1f"'`&,;<>(){}\[\]|]+)(?<![\\.:]))"""
)
NO_SECRET = r"(?i)^(true|false|null|none|nil|undefined|yes|no|on|off|string|str|int|required|optional|bearer|basic)$"
HARMLESS = r"(?i)(sha\d|md5|checksum|digest|commit|uuid|guid|version|isbn|phone|call|card|invoice|order|build|serial|www|http|@)"
# Parts of names, hosts and files.
DICTIONARY = (
    "account access address admin android apple archive article backup beta binary blog book build cache center chapter "
    "client cloud code com company config content copy data date default demo device doc download email error example "
    "file final folder form google group guide home host html http image index info install item java library license "
    "linux list local login mail main manual master media message micro mobile model module music name net network news "
    "number office online open order org package page part photo play post print product profile project public python "
    "query read release report research sample school search section server service session shop site social soft source "
    "start state story student studio support system table tech test text the time title tool update upload user video "
    "view volume web week windows word work world www year"
).split()

# A known format of keys, or a value assigned to a credential's name.
KNOWN_KEY = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[A-Za-z0-9-]{10,}$|^AIza[A-Za-z0-9_-]{35}$"
# Addresses of machines and people, dates, and numbers of cards and telephones.
KNOWN_OTHER = r"^[0-9.+()/:_-]+$|^[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[a-z]{2,6}$|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"

# Marks put before a credential's name, and before and after the value assigned to it.
NAME, START, END = "\x01", "\x02", "\x03"
MARKS = NAME + START + END
# An assigned value with its name, or a run of characters of keys; up to 40 characters (80 at surrogate pairs) before it and one after it.
_KEY = "[A-Za-z0-9+/_~.-]"
RUN = (
    rf"(?s)(?=[{NAME}{START}]|{_KEY}{{{SHORTEST}}})(?<=(^.{{0,39}}|.{{40,80}}))"
    rf"({NAME}[^{START}]*+(?:{START}[^{END}]*+{END})?+|{START}[^{END}]*+{END}|{_KEY}{{{SHORTEST},}}={{0,2}})(?=(.?))"
)
# Fields of a record or query before the one that names the value.
OTHER_FIELDS = r"(?s)^.*[,;&?](?=[^,;&?]*[=:][^,;&?]*$)"

FEATURES = (
    "length", "class_changes", "digits", "capitals", "vowels", "word_pairs", "in_dictionary", "path_marks",
    "in_path", "credential_beside", "harmless_beside",
)


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What may be a secret: ``id``, ``place`` of its word (from 0), ``value``, the ``word`` around it and the text ``before``.

    Words stand between white space. Every value ``assigned`` to a credential's
    name is a finding, also when the name is in the words before it; a quoted
    value ends at white space. So is every other run of at least ``SHORTEST``
    characters of keys if its word has a digit or such a name. A word can have
    many. Of a long word, ``word`` is the part that the value stands in.
    """
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), MARKS, "\x04\x04\x04")
    marked = F.regexp_replace(text, f"({ASSIGNMENT}){ASSIGNED}", f"{NAME}$1{START}$3{END}")
    word_list = docs.select(F.col(id_col).alias("id"), F.split(marked, r"\s+").alias("words"))

    def candidate(word: Column, place: Column) -> Column:
        before = F.concat_ws(" ", F.get("words", place - 2), F.get("words", place - 1))
        return F.when(
            word.contains(START) | (F.length(word) >= SHORTEST) & (word.rlike("[0-9]") | word.rlike(CREDENTIAL + r"\w*[\"']?[=:]")),
            F.struct(place.alias("place"), word.alias("word"), before.alias("before")),
        )

    def plain(text: Column) -> Column:
        return F.translate(text, MARKS, "")

    words = word_list.select("id", F.explode(F.filter(F.transform("words", candidate), lambda f: f.isNotNull())).alias("f")).select("id", "f.*")
    parts = [F.regexp_extract_all("word", F.lit(RUN), F.lit(i)).alias(name) for i, name in enumerate(("ahead", "run", "next"), 1)]
    runs = words.select("id", "place", "before", F.explode(F.arrays_zip(*parts)).alias("r")).select("id", "place", "before", "r.*")
    assigned = F.col("run").contains(START)
    # What a credential's name begins with is no value.
    run = F.when(F.col("next") == NAME, F.regexp_replace("run", r"(?<![A-Za-z])(?:[A-Za-z]++[_-])*+[A-Za-z]*+$", "")).otherwise(F.col("run"))
    value = F.when(assigned, F.regexp_extract("run", f"{START}([^{END}]*)", 1)).otherwise(F.regexp_replace(run, r"^[./~-]+|[./~-]+$", ""))
    ahead = plain(F.concat("ahead", F.when(assigned, F.substring_index("run", START, 1)).otherwise("")))
    own = F.regexp_replace(ahead, OTHER_FIELDS, "")
    return runs.select(
        "id", "place", value.alias("value"), F.concat(own, F.when(assigned, value).otherwise(F.col("run")), plain(F.col("next"))).alias("word"),
        F.when(own == ahead, F.concat_ws(" ", plain(F.col("before")), ahead)).otherwise(own).alias("before"), assigned.alias("assigned"),
    ).where(F.when(F.col("assigned"), F.col("value").rlike(r"[\p{L}\p{N}]")).otherwise((F.length("value") >= SHORTEST) & ~F.col("value").startswith(NAME)))


def described(found: DataFrame) -> DataFrame:
    """Add the features of ``FEATURES`` to findings."""
    value, size = F.col("value"), F.length("value")

    def share(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / size

    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")
    return found.withColumns(
        {
            "length": F.least(size, F.lit(200)).cast("double"),
            "class_changes": F.length(F.regexp_replace(classes, r"(.)\1+", "$1")) / size,
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "vowels": share("[aeiouyAEIOUY]"),
            # Letters that often follow each other in European languages.
            "word_pairs": share("th|he|in|er|an|re|on|en|nd|es|st|ti|te|de|le|ou|ch|ei|ie|un|la|or|ar|al|ra|ed|is|it|nt|at", F.lower(value)),
            "in_dictionary": share("|".join(sorted(DICTIONARY, key=len, reverse=True)), F.lower(value)),
            "path_marks": share("[./_-]"),
            "in_path": F.col("word").rlike(r"://|@|^[\w.-]*/|\\").cast("double"),
            "credential_beside": F.col("before").rlike(CREDENTIAL).cast("double"),
            "harmless_beside": F.col("before").rlike(HARMLESS).cast("double"),
        }
    )


def rule_label(found: DataFrame) -> Column:
    """1 for plain secrets, 0 for plain look-alikes, null where the rules can't tell."""
    value, assigned = found["value"], found["assigned"]
    return (
        F.when(value.rlike(KNOWN_KEY), 1)
        .when(assigned & value.rlike(NO_SECRET), 0)
        .when(assigned & ~value.rlike(KNOWN_OTHER), 1)
        .when(~assigned & (value.rlike(KNOWN_OTHER) | found["word"].rlike("@|://") | (found["harmless_beside"] == 1)), 0)
    ).cast("double")


def made_up_examples(spark: SparkSession) -> DataFrame:
    """Labelled findings of invented texts: keys and passwords in their usual places, and what is often taken for one.

    They are the same on every run, so the forest knows both kinds whatever a
    table holds.
    """
    rng = random.Random(5)

    def drawn(letters: str, least: int, most: int) -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randint(least, most)))

    digits, lower, hexadecimal = "0123456789", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
    mixed = digits + lower + lower.upper()

    def name() -> str:
        return "-".join(rng.choice(DICTIONARY) for _ in range(rng.randint(2, 4)))

    examples = []
    for _ in range(MADE_UP):
        key = rng.choice([drawn(hexadecimal, 32, 40), drawn(mixed, 20, 44), drawn(mixed + "+/", 40, 60), rng.choice(DICTIONARY) + drawn(digits + "!$", 2, 4)])
        place = rng.choice(['token = "{}" in', "password: {}", "export API_KEY={}", "my secret is {} now", "auth {}", "key {} for"] + ["with {} in it"] * (len(key) > 19))
        examples.append((place.format(key), key))
        other = rng.choice([
            f"our {name()}-{drawn(digits, 1, 4)} page", f"our {drawn(lower, 4, 7)}-{drawn(digits, 2, 2)}-{drawn(lower, 8, 12)} page", f"commit {drawn(hexadecimal, 40, 40)}", f"sha256 {drawn(hexadecimal, 64, 64)}",
            f"see https://{name()}.example/{name()}/{drawn(digits, 4, 4)}/{name()}", f"in /{name()}/{name()}_{drawn(digits, 1, 3)}.txt", f"version {name()}-1.{drawn(digits, 1, 2)}", f"order {drawn(digits, 12, 16)}",
            f"from {name()}{drawn(digits, 1, 2)}.example.org", f"{drawn(lower, 5, 9)}_{drawn(lower, 5, 9)}_{drawn(digits, 4, 8)} is a file",
        ])
        examples.append((other, None))
    texts = spark.createDataFrame([(i, text, secret) for i, (text, secret) in enumerate(examples)], "doc_id long, text string, secret string")
    found = described(findings(texts)).join(texts.select(F.col("doc_id").alias("id"), "secret"), "id")
    return found.withColumn("label", F.coalesce(F.contains("secret", "value"), F.lit(False)).cast("double"))


def judged(found: DataFrame) -> DataFrame:
    """Add ``score``, the forest's probability that a finding is a secret, and ``secret``.

    ``found`` has the columns of ``described`` and is read several times. The
    forest learns from a sample of the findings that rules can label, and from
    the made-up ones.
    """
    labelled = found.withColumn("label", rule_label(found))
    secrets, others = (max(n, 1) for n in labelled.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first())
    share = F.when(F.col("label") == 1, EXAMPLES_PER_LABEL / secrets).otherwise(EXAMPLES_PER_LABEL / others)
    chosen = F.pmod(F.xxhash64("value", "place"), F.lit(1_000_000)) < share * 1_000_000
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, probabilityCol="probability")
    examples = [df.select(*FEATURES, "label") for df in (labelled.where(F.col("label").isNotNull() & chosen), made_up_examples(found.sparkSession))]
    model = forest.fit(vectors.transform(examples[0].unionByName(examples[1])).select("features", "label"))
    scored = model.transform(vectors.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.withColumn("secret", F.col("score") >= 0.5).drop("features", "rawPrediction", "probability", "prediction")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All findings of ``docs`` with ``score`` and ``secret``.

    One row per finding: ``id``, ``place``, ``value``, ``word``, ``before``,
    ``assigned``, the features and the forest's judgement. Repeated ids and rows are scanned
    each. Null and empty texts have no findings, nor has an empty table.
    """
    folder = fresh_dir(docs.sparkSession, "secret-findings")
    described(findings(docs, id_col, text_col)).write.parquet(folder)
    return judged(docs.sparkSession.read.parquet(folder))


def redact(text: Column, secrets: Column) -> Column:
    """``text`` with every occurrence of each of ``secrets`` replaced, longest first."""
    longest_first = F.array_sort(secrets, lambda a, b: F.length(b) - F.length(a))
    return F.aggregate(longest_first, text, lambda t, s: F.replace(t, s, F.lit(REDACTED)))


def stands_out(value: Column) -> Column:
    """Whether a secret can't be mistaken for a word or number elsewhere in its text."""
    return (F.length(value) >= SHORTEST) | value.rlike("^(?=.*[0-9])(?=.*[A-Za-z]).{6}")


def redact_assigned(text: Column, secrets: Column) -> Column:
    """``text`` with each of ``secrets`` replaced where it is assigned to a credential's name."""

    def replaced(t: Column, s: Column) -> Column:
        literal = F.regexp_replace(s, "([^A-Za-z0-9])", r"\\$1")
        return F.regexp_replace(t, F.concat(F.lit(f"({ASSIGNMENT})"), literal, F.lit("(?![A-Za-z0-9])")), F.lit(f"$1{REDACTED}"))

    return F.aggregate(secrets, text, replaced)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """What may be a secret in any document, and what the forest makes of it.

    Secrets themselves stay out of the report; it gives their checksum.
    """
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("place").cast("long").alias("place"), F.length("value").alias("length"),
        F.sha2("value", 256).alias("value_sha256"), "score", "secret",
    )
