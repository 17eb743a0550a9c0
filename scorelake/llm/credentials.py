"""Finding leaked secrets, such as access tokens and passwords, in texts.

Patterns pick candidates: long strings with digits, and values given to a telling name. Most
such strings are harmless, so a random forest judges each by its length, how often its characters
change kind, how much of it is dictionary words, whether it looks like a path, and the words next
to it. All of it runs as built-in functions and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES = "passw(?:or)?d|passwd|pwd|secret|token|credentials?|auth|bearer|api[_-]?key|access[_-]?key|private[_-]?key"
HARMLESS = "commit|checksum|sha\\d*|md5|digest|hash|uuid|version|revision|build|example|sample|isbn|serial|order"
VALUE = "[A-Za-z0-9_+/=.~-]"
#: A string of 16 characters or more with a digit in it, or what follows a telling name.
CANDIDATE = (
    f"(?<!{VALUE})(?=[A-Za-z_+/=.~-]*+[0-9]){VALUE}{{16,}}+"
    f"|(?i:{NAMES})[\"']?\\s{{0,3}}[:=]\\s{{0,3}}[\"']?[^\\s\"']{{6,}}+"
)
WORDS = (
    "about access account admin after array before class client common config connect content"
    " data database default device document download error example field file first format"
    " function group image index input item language library license list local message method"
    " model module name node number object option order output package page param path point"
    " process product project property python query record release report request result return"
    " sample script search section select server service session setting source spark status"
    " string style system table target template test text time title type update upload user"
    " value version view window with word work world write"
).split()
FEATURES = [
    "length", "changes", "variety", "digits", "dictionary", "slashes", "dots", "extension",
    "named", "harmless", "assigned", "quoted",
]


#: Candidates whose places are added up in one go. Arrays grow by copying, so long ones are put together from parts.
STRIDE = 256


def running_sum(sizes: Column) -> Column:
    """The sum of the sizes before each item of an array."""

    def grown(items: Column, start: Column) -> Column:
        sums = F.aggregate(items, F.array(start), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))
        return F.slice(sums, 1, F.size(items))

    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(STRIDE)), lambda i: F.slice(sizes, i, STRIDE))
    starts = grown(F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda a, b: a + b)), F.lit(0))
    return F.flatten(F.zip_with(parts, starts, grown))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, and the ``secret``, ``start``, ``before`` and ``after`` of every
    candidate in a text, each time it stands there."""
    parts = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
        F.split("text", CANDIDATE, -1).alias("gaps"),
    )
    # Each candidate has six characters or more, so it and the 40 before it lie in the last seven pieces.
    parts = parts.select(
        "doc_id", "text_hash", "found", F.transform("gaps", lambda g: F.length(g)).alias("gap_sizes"),
        F.transform("gaps", lambda g: F.right(g, F.lit(40))).alias("gap_ends"),
        F.transform("gaps", lambda g: F.left(g, F.lit(20))).alias("gap_starts"),
    ).withColumn("sizes", F.expr("transform(found, (x, i) -> gap_sizes[i] + length(x))"))
    rows = parts.withColumn("sums", running_sum(F.col("sizes"))).select("doc_id", "text_hash", F.inline(F.expr("""
        transform(found, (x, i) -> named_struct(
            'found', x,
            'at', sums[i] + gap_sizes[i],
            'lead', right(concat(
                array_join(zip_with(
                    slice(gap_ends, greatest(i - 6, 1), least(i, 7)), slice(found, greatest(i - 6, 1), least(i, 7)), (g, f) -> concat(g, f)
                ), ''), gap_ends[i]), 40),
            'after', gap_starts[i + 1]
        ))
    """)))
    # Of a name with its value, only the value is the secret.
    value = F.regexp_replace("found", f"^(?i:{NAMES})[\"']?\\s*[:=]\\s*[\"']?", "")
    rows = rows.withColumn("secret", value).where("secret != ''")
    return rows.withColumn("name", F.expr("left(found, length(found) - length(secret))")).select(
        "doc_id",
        "text_hash",
        "secret",
        (F.col("at") + F.length("name")).alias("start"),
        F.expr("right(concat(lead, name), 40)").alias("before"),
        "after",
    )


def with_features(found: DataFrame) -> DataFrame:
    size = F.length("secret")

    def share(pattern: str) -> Column:
        return F.regexp_count("secret", F.lit(pattern)) / size

    plain = F.regexp_replace(F.lower("secret"), "|".join(sorted(WORDS, key=len, reverse=True)), "")
    near = F.lower(F.substring(F.col("before"), -30, 30))
    return found.withColumns(
        {
            "length": size.cast("double"),
            "changes": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
            "variety": F.size(F.array_distinct(F.split("secret", ""))) / size,
            "digits": share("[0-9]"),
            "dictionary": (size - F.length(plain)) / size,
            "slashes": F.regexp_count("secret", F.lit("/")).cast("double"),
            "dots": F.regexp_count("secret", F.lit("[.]")).cast("double"),
            "extension": F.col("secret").rlike("[.][a-z]{2,4}$").cast("double"),
            "named": near.rlike(f"(?:{NAMES})\\W{{0,6}}$").cast("double"),
            "harmless": near.rlike(f"(?:{HARMLESS})\\W{{0,12}}(?:\\w+\\W{{1,3}})?$").cast("double"),
            "assigned": near.rlike("[:=]\\s*[\"']?$").cast("double"),
            "quoted": F.col("after").rlike("^[\"']").cast("double"),
        }
    )


def made_up_findings(spark: SparkSession, each: int = 60) -> DataFrame:
    """Labelled findings to train on where a team has none of its own: ``secret``, ``before``,
    ``after`` and ``label``. All values are made up from checksums of numbers."""
    hexes, mixed = "sha1(seed)", "translate(base64(unhex(sha2(seed, 256))), '=', '')"
    word = "element_at(words, cast(1 + pmod(hash(seed, {}), size(words)) as int))"
    words = [word.format(i) for i in range(4)]
    phrase = f"concat_ws('_', {', '.join(words)}, cast(id as string))"
    path = f"concat('/', {words[0]}, '/', {words[1]}, '/', {words[2]}, cast(id as string), '.html')"
    host = f"concat('mail', cast(id as string), '.', {words[0]}, '.', {words[1]}, '.com')"
    plain = "cast(abs(xxhash64(seed)) as string)"
    cases = [
        # value, text before, text after, is it a secret
        (hexes, 'token = "', '" and', 1),
        (hexes, "secret: ", " then", 1),
        (hexes, "api_key='", "'", 1),
        (mixed, 'password = "', '"', 1),
        (mixed, "Authorization: Bearer ", "\n", 1),
        (f"substring({mixed}, 1, 12)", 'pwd = "', '"', 1),
        (f"substring({mixed}, 1, 20)", "access_key=", " ", 1),
        (f"concat('key_', {mixed})", "we used ", " for it", 1),
        (hexes, "fixed in commit ", " by", 0),
        (hexes, "sha1 checksum: ", " ok", 0),
        ("md5(seed)", 'md5 = "', '"', 0),
        (hexes, "see ", " in the log", 0),
        (phrase, "call ", " here", 0),
        (phrase, 'token = "', '"', 0),
        (path, "at ", " today", 0),
        (path, "url = '", "'", 0),
        (host, "write to someone@", " or", 0),
        (plain, "order number ", " was", 0),
        (plain, "and then ", " of the", 0),
        ("'your-password-here'", 'password = "', '"', 0),
        ("'xxxxxxxxxxxxxxxxxxxx'", "token = ", " ", 0),
    ]
    seeds = spark.range(each).select(
        "id", F.lit(WORDS).alias("words"), F.expr("concat('made up ', id)").alias("seed")
    )
    rows = [
        F.struct(F.expr(v).alias("secret"), F.lit(b).alias("before"), F.lit(a).alias("after"), F.lit(y).alias("label"))
        for v, b, a, y in cases
    ]
    return seeds.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def train(findings: DataFrame, trees: int = 30, depth: int = 8) -> PipelineModel:
    """A random forest from labelled findings, with columns as ``made_up_findings`` has them."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="4")
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
    return Pipeline(stages=steps).fit(with_features(findings))


def find_secrets(docs: DataFrame, model: PipelineModel | None = None, least: float = 0.5) -> DataFrame:
    """Every secret in the texts of ``docs``, where it first stands and how sure the model is.

    Returns ``doc_id``, ``text_hash``, ``secret``, ``start`` (from 0), ``length`` and ``score``,
    once for each different secret of a text. A string that stands in several places is judged in
    each, and the highest score counts. Repeated rows count once, and null or empty texts have no
    secrets.
    """
    model = model or train(made_up_findings(docs.sparkSession))
    judged = model.transform(with_features(candidates(docs)))
    surest = judged.groupBy("doc_id", "text_hash", "secret").agg(
        F.min("start").alias("start"), F.max(vector_to_array("probability")[1]).alias("score")
    )
    return surest.select(
        "doc_id", "text_hash", "secret", "start", F.length("secret").alias("length"), "score"
    ).where(F.col("score") >= least)


def masked(secret: Column) -> Column:
    """A secret's first four characters, enough to recognise it by."""
    return F.concat(F.substring(secret, 1, 4), F.lit("..."))


def redact(docs: DataFrame, mask: str = "[SECRET]", model: PipelineModel | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars``, if there, counted anew.

    All rows stay. Only texts that have a candidate are looked up among the findings.
    """
    some = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    found = find_secrets(docs, model).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("length", "secret")), asc=False).alias("_secrets")
    ).toDF("_id", "_hash", "_secrets")
    touched = docs.where(some)
    same = touched["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(touched["text"]) == found["_hash"])
    clean = F.aggregate(
        F.coalesce("_secrets", F.array()), F.col("text"), lambda t, s: F.replace(t, s["secret"], F.lit(mask))
    )
    changed = {"text": clean} | ({"n_chars": F.length(clean).cast("long")} if "n_chars" in docs.columns else {})
    mended = touched.join(found, same, "left").withColumns(changed).select(docs.columns)
    return docs.where(~some).union(mended)
