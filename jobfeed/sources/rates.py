"""Exchange-rate documents to a rate table.

Rate documents are daily XML files (windows-1251) of repeated ``Valute``
elements holding ``CharCode``, ``Nominal`` and ``Value`` (decimal comma,
roubles per ``Nominal`` units).  Parsing stays on the JVM with ``from_xml``;
the three fields read are ASCII, so decoding the bytes as ISO-8859-1 keeps
them intact and keeps element order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.rates import fx_unit_rate

# Schema of one document as far as the rate table needs it.  The corrupt
# record column is filled when the document is not well-formed XML.
_DOC_SCHEMA = ("Valute array<struct<CharCode: string, Nominal: string, Value: string>>, "
               "_corrupt_record string")
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}

_RATE_DATE_IN_NAME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$"


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document per file name; repeated downloads are read once.

    Copies carry the same bytes; if they ever differ, the earliest download
    wins so that the choice is deterministic.
    """
    return (docs.groupBy("file_name")
            .agg(F.min_by("content", "fetched_at").alias("content"),
                 F.count(F.lit(1)).alias("copies")))


def parse_documents(docs: DataFrame) -> DataFrame:
    """``file_name, rate_date, copies, well_formed, valute`` per distinct document."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    parsed = F.from_xml(text, _DOC_SCHEMA, _XML_OPTIONS)
    root = F.regexp_extract(text, r"<([A-Za-z_][^\s/>]*)", 1)
    # The parser stops at the end of the root element; only comments may follow it.
    end = F.instr(text, F.concat(F.lit("</"), root, F.lit(">")))
    rest = F.substring(text, end + F.length(root) + 3, F.length(text))
    complete = (end == 0) | rest.rlike(r"(?s)\A\s*(<!--.*?-->\s*)*\z")
    return (distinct_documents(docs)
            .select("file_name", "copies", parsed.alias("doc"), complete.alias("complete"))
            .select(
                "file_name",
                F.regexp_extract("file_name", _RATE_DATE_IN_NAME, 1).try_cast("date").alias("rate_date"),
                "copies",
                (F.col("doc._corrupt_record").isNull() & F.col("complete")).alias("well_formed"),
                F.col("doc.Valute").alias("valute"),
            ))


def rate_entries(parsed: DataFrame) -> DataFrame:
    """Every ``Valute`` element of the well-formed documents, in document order."""
    return (parsed.where("well_formed")
            .select("file_name", "rate_date", F.posexplode("valute").alias("pos", "v"))
            .select("file_name", "rate_date", "pos",
                    F.col("v.CharCode").alias("currency"),
                    fx_unit_rate(F.col("v.Value"), F.col("v.Nominal")).alias("rate")))


def load_rate_table(docs: DataFrame) -> DataFrame:
    """Roubles per one foreign unit, one row per rate date and currency code.

    The date comes from the file name; files without one are left out.  A document that is not well-formed
    yields no rows; within a document the first element of a code counts even
    if it is malformed, in which case its rate is null.  Codes are
    case-sensitive and there is no rouble row.
    """
    return (rate_entries(parse_documents(docs))
            .where(F.col("currency").isNotNull() & F.col("rate_date").isNotNull())
            .groupBy("rate_date", "currency")
            .agg(F.min_by(F.struct("rate"), F.col("pos")).alias("first"))
            .select("rate_date", "currency", F.col("first.rate").alias("rate")))


def rates_for_date(rate_table: DataFrame, rate_date: str) -> DataFrame:
    """The rates of the latest rate date on or before ``rate_date`` having any row.

    Returns ``currency, rate``.  The chosen date is found with a global
    aggregate over the (small) rate table, never by collecting it.
    """
    target = F.lit(rate_date).cast("date")
    chosen = (rate_table.where(F.col("rate_date") <= target)
              .agg(F.max("rate_date").alias("chosen_date")))
    return (rate_table.join(chosen, rate_table["rate_date"] == chosen["chosen_date"], "inner")
            .select("currency", "rate"))


def validate_documents(docs: DataFrame) -> DataFrame:
    """Per distinct file name: copies, well-formedness and entry diagnostics.

    ``entries`` counts ``Valute`` elements (0 when not well-formed), ``codes``
    distinct codes, ``repeated_codes`` codes seen more than once and
    ``unusable`` codes whose first entry yields no rate.
    """
    parsed = parse_documents(docs)
    per_code = (rate_entries(parsed)
                .where(F.col("currency").isNotNull())
                .groupBy("file_name", "currency")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min_by(F.struct("rate"), F.col("pos")).alias("first")))
    per_doc = (per_code.groupBy("file_name")
               .agg(F.count(F.lit(1)).alias("codes"),
                    F.count(F.when(F.col("n") > 1, 1)).alias("repeated_codes"),
                    F.count(F.when(F.col("first.rate").isNull(), 1)).alias("unusable")))
    return (parsed
            .select("file_name", "copies", "well_formed",
                    F.when(F.col("well_formed") & F.col("valute").isNotNull(), F.size("valute"))
                    .otherwise(F.lit(0)).cast("int").alias("entries"))
            .join(per_doc, "file_name", "left")
            .select("file_name", "copies", "well_formed", "entries",
                    F.coalesce("codes", F.lit(0)).cast("int").alias("codes"),
                    F.coalesce("repeated_codes", F.lit(0)).cast("int").alias("repeated_codes"),
                    F.coalesce("unusable", F.lit(0)).cast("int").alias("unusable")))


def rate_documents_from_files(spark, root: str, glob: str = "*.xml") -> DataFrame:
    """Stored rate documents read straight from files, shaped like the rate-document table.

    ``file_name`` is the path below ``root`` (for example ``rates/2026-10-01.xml``),
    ``fetched_at`` the file's modification time and ``content`` its bytes.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(path).toString().rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(root))
    return files.select(F.substring("path", len(qualified) + 2, 1 << 20).alias("file_name"),
                        F.col("modificationTime").alias("fetched_at"), "content")
