"""Licence texts recognised by a digest of their canonical form.

Copies of one licence differ in case, punctuation, line breaks, copyright
lines, spelling, holders' names and appendices.  With these normalised, equal texts have equal digests,
and whole documents are joined to the digests of known licences.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence guidelines treat as the same word: the first is turned into the second.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "catalogue": "catalog", "centre": "center", "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "maximise": "maximize", "modelled": "modeled",
    "modelling": "modeling", "offence": "offense", "optimise": "optimize", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "signalling": "signaling", "sublicence": "sublicense", "utilisation": "utilization",
    "whilst": "while", "wilful": "wilfull", "noncommercial": "non commercial",
}
# A line that begins by naming a holder or year.  Licences speak of copyright too, and when their lines are broken anew
# such a sentence may begin one; it goes on with one of these words.
_IN_SENTENCES = (r"also|and|are|disclaimers?|doctrines|holders?|if|in|interests?|is|laws?|licen[cs]es?|lines?|notices?|of|on|or|owners?"
                 r"|ownership|permission|resulting|statements?|treat(?:y|ies)|the (?:software|library|program)")
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright(?!\s+(?:" + _IN_SENTENCES + r")\b)[ \t:](?=[^\n]*[\p{L}\p{N}])|©|\(c\)\s*\d{4}|all rights reserved)"
                  r"[^\n]*$")
# Numbers of clauses, which some copies replace by stars or dashes.
CLAUSE_NUMBER = r"(?:^|(?<=\s))\(?\d{1,2}[.)](?=\s)"

# Parts of the canonical words that differ between copies of one licence, and what is left of them: a title in front of
# a short licence, the holder's name in its clauses, and the advice behind the terms on how to apply them.
VARIABLE_PARTS = [
    (r"^(?:the )?(?:mit|isc|bsd|0bsd|zero clause bsd|bsd zero clause|(?:new |simplified |modified |revised )?bsd(?: \d clause)?"
     r"|bsd \d clause (?:new or revised|simplified|new|revised)) license (?:mit )?", ""),
    (r"\b(neither the name of) .{1,200}? (nor the names of) .{1,200}? (may be used)\b", "$1 $2 $3"),
    (r"\b(software is provided by) .{1,200}? (as is)\b", "$1 $2"),
    (r"\b(in no event shall) .{1,200}? (be liable)\b", "$1 $2"),
    (r"\b(end of terms and conditions) (?:appendix )?how to apply .{0,4000}$", "$1"),
]


def canonical(text: Column) -> Column:
    """The words of ``text`` in lower case and one spelling, without copyright lines and other variable parts."""
    body = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " "), CLAUSE_NUMBER, " ")
    words = F.split(F.btrim(F.regexp_replace(body, r"[^\p{L}\p{N}]+", " ")), " ")
    spelling = F.create_map(*(F.lit(w) for pair in EQUIVALENT_WORDS.items() for w in pair))
    joined = F.array_join(F.transform(words, lambda w: F.coalesce(spelling[w], w)), " ")
    for pattern, rest in VARIABLE_PARTS:
        joined = F.regexp_replace(joined, pattern, rest)
    return joined


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of some licences in wide use, by their usual identifiers."""
    texts = sorted((files(__package__) / "licences").iterdir(), key=lambda f: f.name)
    return spark.createDataFrame([(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in texts],
                                 "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``canonical_sha256`` and the ``licence`` whose whole text the document is, or null.

    ``licences`` has ``licence, text``.  Of licences with the same canonical
    text the first by name is given.  A text without words, or null, is none.
    Repeated rows stay; columns of ``docs`` called like a new one are replaced.
    """
    def digest(column: str) -> Column:
        return F.sha2(F.nullif(canonical(F.col(column)), F.lit("")), 256)

    known = (licences.select(digest("text").alias("__known"), "licence").where("__known IS NOT NULL")
             .groupBy("__known").agg(F.min("licence").alias("licence")))
    keyed = docs.drop("licence", "canonical_sha256").withColumn("canonical_sha256", digest(text))
    return keyed.join(known, F.col("canonical_sha256") == F.col("__known"), "left").drop("__known")
