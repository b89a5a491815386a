"""Secrets in texts, with a random forest that removes false alarms.

Every word of 16 or more characters with a digit is a candidate, and so is
whatever is assigned to or follows a cue word such as "password".  The forest
judges its length and mix of characters, how usual its character transitions are,
how much of it is dictionary words, whether it looks like a path or a UUID, and
whether the words around it speak of secrets or of hashes and ids.

It is trained on labelled findings: those of the corpus whose form leaves no doubt,
and typical cases whose form alone does not tell, such as a commit hash and a token.

All steps are DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import id_and_text, sample_rows, stored

MIN_CHARS = 16
CUES = r"(?i)pass|pwd|secret|token|key|auth|credential|bearer"
#: The end of a cue word, and a cue word with a value assigned to it.
CUE_WORD = r"(?i)(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|auth(?:orization)?|credential|bearer)s?[^A-Za-z]*$"
ASSIGNED = rf"(?:{CUES})[\w-]*[\"']?\s{{0,3}}[=:]+\s{{0,3}}"
LINK = r"(?i)^(?:[=:]+>?|is)$"
#: A word; a quoted value assigned to a cue word is one, with its spaces.
WORD = r"[^\s\"']++(?!\S)|" + "|".join(rf"(?:[^\s\"'=:]*[=:]+)?{q}(?<=(?:{CUES})[\w-]{{0,30}}[\"']?\s{{0,3}}[=:]{{1,2}}\s{{0,3}}{q})[^{q}\n]*{q}\S*"
                for q in "\"'") + r"|\S+"
#: Only in texts with this does ``WORD`` differ from plain words, which are much faster to find.
QUOTED = r"[=:]\s{0,3}[\"']"
#: Words by which a long value is named as something public.
PUBLIC = (r"(?i)commit|revision|\brev\b|merge|sha-?\d|md5|checksum|digest|hash|fingerprint|uuid|guid|etag|\bids?\b|_id\b|build|version|"
          r"order|invoice|ticket|request|trace|isbn|serial|tracking")
UUID = r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b"
FEATURES = ("length", "digits", "upper", "lower", "signs", "turns", "distinct", "hex", "known_words", "transitions", "path_like",
            "uuid", "cue_before", "cue_inside", "cue_after", "public_before", "public_inside", "public_after", "assigned")
#: What character transitions are counted between: letters, any digit, and (number 0) anything else.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0"
#: Label, words before, finding and word after; ``{hex}`` and the like stand for a value.
TYPICAL = [
    *((0.0, before, "{hex}", after) for before, after in (
        ("in commit", "we"), ("commit", ""), ("at revision", "of"), ("merge of", "into"), ("sha1 checksum", ""), ("its hash", "is"),
        ("hash is", ""), ("checksum is", "for"), ("the digest", "matches"), ("git checkout", ""), ("fixed by", "commit"))),
    *((0.0, before, "{sha}", after) for before, after in (
        ("file checksum", ""), ("sha256 digest", "of"), ("hash is", ""), ("checksum:", ""), ("SHA-256 is", "and"))),
    (0.0, "the file", "sha256:{sha}", ""), (0.0, "etag", "\"{hex}\"", ""), (0.0, "with", "commit={hex}", ""),
    *((0.0, before, "{uuid}", after) for before, after in (
        ("request id", "failed"), ("the uuid", "is"), ("for user", "and"), ("order", "was"), ("trace", ""), ("", ""), ("id is", ""))),
    (0.0, "see", "/srv/data/{hex}/part", "for"), (0.0, "order number", "{number}", "was"), (0.0, "a key", "point", "is"),
    (0.0, "public key", "fingerprint", "is"), (0.0, "the token", "was", "lost"), (0.0, "the password", "field", "is"),
    *((1.0, before, value, after) for before, after in (
        ("token is", ""), ("secret is", "so"), ("api key", "for"), ("the token", "works"), ("with password", "and"), ("bearer", ""),
        ("password is", ""), ("key is", "and"), ("access token:", "")) for value in ("{hex}", "{sha}", "{mixed}")),
    (1.0, "auth token", "{uuid}", ""), (1.0, "secret key:", "{uuid}", "and"), (1.0, "use", "api_key={hex}", "to"),
    (1.0, "use", "token={mixed}", ""), (1.0, "export", "SECRET={sha}", ""), (1.0, "then", "{hex}", "token"),
]


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``word`` (its number in the text), ``finding`` and the words ``before`` and ``after`` it."""
    split_by = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    words = id_and_text(docs).select(
        "doc_id", F.when(F.col("text").rlike(QUOTED), split_by(WORD)).otherwise(split_by(r"\S+")).alias("words"),
        F.col("text").rlike(CUES).alias("cued"))
    word = lambda i: F.get("words", i)
    long = lambda i: (F.length(word(i)) >= MIN_CHARS) & word(i).rlike("[0-9]")
    follows = lambda i: word(i - 1).rlike(CUE_WORD) | (word(i - 1).rlike(LINK) & word(i - 2).rlike(CUE_WORD))
    named = lambda i: word(i).rlike(ASSIGNED + r"[^\s=:]") | (F.coalesce(follows(i), F.lit(False)) & ~word(i).rlike(LINK))
    # Only a word that holds a cue, or one of the two after it, can be named: few words meet the slow patterns.
    numbers = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1, F.lit(1)))
    words = words.withColumn("marked", F.filter(numbers, lambda i: long(i) | (F.col("cued") & word(i).rlike(CUES))))
    near = F.array_distinct(F.flatten(F.transform("marked", lambda i: F.array(i, i + 1, i + 2))))
    at = F.filter(near, lambda i: (i < F.size("words")) & (long(i) | named(i)))
    found = F.transform(at, lambda i: F.struct(
        i.alias("word"), F.get("words", i).alias("finding"),
        F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)).alias("before"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after")))
    return words.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def common_words(docs: DataFrame, least_share: float = 1 / 2_000) -> list[str]:
    """The words of three letters or more that make up ``least_share`` of all of them; at most ``1 / least_share`` words."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where("length(word) > 2")
    counts = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return sorted(row["word"] for row in counts.where(F.col("n") >= max(1.0, total * least_share)).select("word").collect())


def typical_findings(spark: SparkSession, each: int = 100) -> DataFrame:
    """``TYPICAL`` as labelled findings, every case with ``each`` different values."""
    cases = spark.createDataFrame([(i, *case) for i, case in enumerate(TYPICAL)],
                                  "case int, label double, before string, finding string, after string")
    sha = F.sha2(F.concat_ws(" ", "case", "id"), 256)
    part = lambda start, size: F.substring(sha, start, size)
    values = {"{hex}": part(1, 40), "{sha}": sha, "{number}": F.conv(part(1, 13), 16, 10),
              "{uuid}": F.concat_ws("-", part(1, 8), part(9, 4), part(13, 4), part(17, 4), part(21, 12)),
              "{mixed}": F.substring(F.translate(F.base64(F.unhex(sha)), "+/=", "_-"), 1, 24)}
    finding = F.col("finding")
    for name, value in values.items():
        finding = F.replace(finding, F.lit(name), value)
    return cases.crossJoin(F.broadcast(spark.range(each))).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("word"), finding.alias("finding"), "before", "after", "label")


def usual_transitions(dictionary: list[str]) -> list[float]:
    """Log probability of each symbol after each other one within the words of ``dictionary``, row by row."""
    number = {symbol: i for i, symbol in enumerate(SYMBOLS, 1)}
    pairs = Counter((number.get(a, 0), number.get(b, 0)) for word in dictionary for a, b in zip(f" {word}", f"{word} "))
    size = len(SYMBOLS) + 1
    totals = [sum(pairs[a, b] for b in range(size)) for a in range(size)]
    return [math.log((pairs[a, b] + 0.1) / (totals[a] + 0.1 * size)) for a in range(size) for b in range(size)]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with one column per feature of the forest."""
    text, size = F.col("finding"), F.length("finding")
    share = lambda drop: (size - F.length(F.regexp_replace(text, drop, ""))) / size
    turns = text
    for run, sign in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        turns = F.regexp_replace(turns, run, sign)
    parts = F.regexp_extract_all(F.lower(text), F.lit("([a-z]{3,})"), 1)
    known = F.filter(parts, lambda p: F.array_contains(F.array(*map(F.lit, dictionary or [""])), p))
    symbols = F.transform(F.split(F.regexp_replace(F.lower(text), "[0-9]", "0"), ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    usual = F.array(*map(F.lit, usual_transitions(dictionary)))
    pairs = F.zip_with(F.slice(symbols, 1, F.greatest(F.size(symbols) - 1, F.lit(0))), F.slice(symbols, 2, F.greatest(F.size(symbols) - 1, F.lit(0))),
                       lambda a, b: F.get(usual, a * (len(SYMBOLS) + 1) + b))
    number: dict[str, Column] = {
        "length": size, "digits": share("[0-9]"), "upper": share("[A-Z]"), "lower": share("[a-z]"),
        "signs": share("[^A-Za-z0-9]"), "turns": F.length(turns) / size,
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / size, "hex": share("[0-9a-f]"),
        "known_words": F.size(known) / F.greatest(F.size(parts), F.lit(1)),
        "transitions": F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p) / F.greatest(F.size(pairs), F.lit(1)),
        "path_like": text.rlike(r"[/\\@]|\.[a-z]{2,4}\b"), "uuid": text.rlike(UUID),
        "cue_before": F.col("before").rlike(CUES), "cue_inside": text.rlike(CUES), "cue_after": F.col("after").rlike(CUES),
        "public_before": F.col("before").rlike(PUBLIC), "public_inside": text.rlike(PUBLIC), "public_after": F.col("after").rlike(PUBLIC),
        "assigned": F.concat_ws(" ", "before", text).rlike(r"[=:]\s*\S+$"),
    }
    return findings.withColumns({name: number[name].cast("double") for name in FEATURES})


def fit(labelled: DataFrame, dictionary: list[str], typical: DataFrame | None = None, max_rows: int = 20_000, trees: int = 40,
        depth: int = 8, seed: int = 1) -> PipelineModel | None:
    """A forest learnt from findings with a ``label`` (1 secret, 0 false alarm).

    Of ``labelled`` it takes about ``max_rows`` at most, up to half of them for each
    label, however rare it is; of ``typical`` all.  ``None`` if there are not both kinds.
    """
    labelled = stored(labelled.where("label is not null"), "labelled-findings")
    rows = sample_rows(labelled.where("label = 0"), max_rows // 2).unionByName(sample_rows(labelled.where("label = 1"), max_rows // 2))
    rows = rows if typical is None else rows.unionByName(typical)
    if rows.select("label").distinct().count() < 2:
        return None
    rows = stored(with_features(rows, dictionary).select("label", *FEATURES), "finding-features")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def find_secrets(docs: DataFrame, model: PipelineModel | None, dictionary: list[str], least: float = 0.5) -> DataFrame:
    """``doc_id``, ``word``, ``finding`` and ``score`` of each secret in ``docs``."""
    return judge(candidates(docs), model, dictionary, least)


def judge(found: DataFrame, model: PipelineModel | None, dictionary: list[str], least: float = 0.5) -> DataFrame:
    """The secrets among candidates; without a model those that are no false alarm by their form, with score 1."""
    if model is None:
        return label_by_format(found).where("label is null or label = 1").select(
            "doc_id", "word", "finding", F.lit(1.0).alias("score"))
    scored = model.transform(with_features(found, dictionary))
    return scored.select("doc_id", "word", "finding", vector_to_array("probability")[1].alias("score")).where(
        F.col("score") >= least)


def label_by_format(findings: DataFrame) -> DataFrame:
    """``findings`` with a ``label`` where their form leaves no doubt, else null.

    Secrets: cloud access keys, and hexadecimal, base64 or quoted mixed values
    assigned to a name such as ``password`` or ``token``.  False alarms: plain
    numbers, addresses, words that merely touch a number, and words without
    digits that nothing assigns.
    """
    text = F.col("finding")
    whole = F.concat_ws(" ", "before", text)
    named = whole.rlike(rf"({CUES})\w*\s*[=:]\s*[\"']?[A-Za-z0-9+/_-]{{16,}}[\"']?$")
    quoted = whole.rlike(ASSIGNED + r"([\"'])(?=[^\"']*[A-Za-z])(?=[^\"']*[^A-Za-z\"'])[^\"']{8,}\1\W*$")
    return findings.withColumn("label", F.when(text.rlike("^(AKIA|ASIA)[0-9A-Z]{16}$") | named | quoted, 1.0)
                               .when(text.rlike(r"^[0-9.,:+()-]+$|@|://|^\D*\d\D*$")
                                     | (text.rlike(r"^\P{N}+$") & ~whole.rlike(r"[=:]\s*\S+$")), 0.0))
