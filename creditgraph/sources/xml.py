"""The catalogue's XML export: cutting, parsing, landing and writing.

Raw exports arrive as text chunks, normally one `<eprint>` element each, but a
chunk may be cut off, hold a malformed element (mismatched tags, a bare `&`)
or two elements glued together.  Everything here is a narrow, per-row Spark
expression:

* elements are cut out of a chunk with one regular expression,
* each element is parsed once with `from_xml` against an explicit schema
  (never inferred), in PERMISSIVE mode so a bad element becomes a corrupt
  record instead of failing the job,
* a chunk's validity is decided with array predicates over its own elements,
  so no shuffle or grouping is needed to reject a whole chunk.

`spark.read.xml` is not used for the raw stream: it reads a large file as one
partition and loses every record after a malformed one.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from creditgraph.functions.names import person_name, trim_controls
from creditgraph.session import staged
from creditgraph.sources.catalogue import CATALOGUE_COLUMN_NAMES, CATALOGUE_SCHEMA, GROUP_ITEM

# The tags of an `eprint` element, with or without a namespace prefix and attributes; `<eprints>` and
# `<eprintid>` do not match.
_TAG = r"(?:[^\s<>/:]+:)?eprint"
_OPENING = rf"""<{_TAG}(?=[\s/>])(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>"""
_CLOSING = rf"</{_TAG}\s*>"
# One complete element.  Comments and CDATA sections may hold any text, closing tags too.
ELEMENT_PATTERN = (
    rf"(?s){_OPENING}(?:(?<=/>)|"
    rf"(?:[^<]++|<!\[CDATA\[.*?\]\]>|<!--.*?-->|<(?!/{_TAG}\s*>))*+{_CLOSING})"
)
# A record in the raw text of a file: up to its closing tag or, if that is missing, up to the next record.
RECORD_PATTERN = rf"(?s){_OPENING}(?:[^<]++|<(?!/?{_TAG}[\s/>]))*+(?:{_CLOSING})?"
RECORD_END = "</eprint>"
# Characters that XML 1.0 cannot hold, not even escaped.
FORBIDDEN = "".join(map(chr, [*range(9), 11, 12, *range(14, 32), 0xFFFE, 0xFFFF]))
LASTMOD_FORMAT = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_PARSED_PERSON = "STRUCT<type: STRING, name: STRUCT<family: STRING, given: STRING>>"
# What is read from one element; every field is text so nothing can fail to convert.
ELEMENT_SCHEMA = (
    "eprintid STRING, date STRING, publication STRING, title STRING, kw STRING, "
    "eprint_status STRING, metadata_visibility STRING, full_text_status STRING, "
    "lastmod STRING, "
    f"contributors STRUCT<item: ARRAY<{_PARSED_PERSON}>>, "
    f"group_contributors STRUCT<item: ARRAY<{GROUP_ITEM}>>, "
    "artists STRUCT<item: ARRAY<STRING>>, "
    f"creators STRUCT<item: ARRAY<{_PARSED_PERSON}>>, "
    "_corrupt_record STRING"
)
# `xs_any` takes the texts of all child elements, in document order.
NAME_PARTS_SCHEMA = "contributors STRUCT<item: ARRAY<STRUCT<name: STRUCT<xs_any: ARRAY<STRING>>>>>"
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
}


def parse_element(element: Column) -> Column:
    """Parse one element's text into the element struct (`_corrupt_record` set when malformed)."""
    return F.from_xml(element, ELEMENT_SCHEMA, PARSE_OPTIONS)


def _elements(xml: Column) -> Column:
    return F.regexp_extract_all(xml, F.lit(ELEMENT_PATTERN), 0)


def _residue_is_blank(xml: Column) -> Column:
    return trim_controls(F.regexp_replace(xml, ELEMENT_PATTERN, "")) == ""


def _well_formed(parsed: Column) -> Column:
    return parsed["_corrupt_record"].isNull()


def _has_id(parsed: Column) -> Column:
    return F.coalesce(trim_controls(parsed["eprintid"]) != "", F.lit(False))


def scan_chunks(chunks: DataFrame) -> DataFrame:
    """Cut every chunk into its `<eprint>` elements and parse each once.

    Adds: `elements` (array of element texts), `parsed` (array of parsed
    structs, same order), `malformed` (some text is not a well-formed
    element) and `missing_id` (an element lacks a non-blank eprintid).
    """
    elements = _elements(F.col("xml"))
    with_elements = chunks.withColumn("elements", elements)
    parsed = F.transform("elements", parse_element)
    return (
        with_elements.withColumn("parsed", parsed)
        .withColumn(
            "malformed",
            (F.size("elements") == 0)
            | ~_residue_is_blank(F.col("xml"))
            | ~F.forall("parsed", _well_formed),
        )
        .withColumn("missing_id", ~F.forall("parsed", _has_id))
    )


def xml_record_scan(chunks: DataFrame) -> DataFrame:
    """One row per element found in a chunk, flagged well-formed or corrupt.

    A chunk without any complete element gives one corrupt row holding the
    chunk's whole text.
    """
    found = _elements(F.col("xml"))
    texts = F.when(F.size(found) > 0, found).otherwise(F.array(F.col("xml")))
    exploded = chunks.select(
        "chunk_id",
        (F.size(found) > 0).alias("complete"),
        F.posexplode(texts).alias("i", "eprint_xml"),
    )
    return exploded.select(
        "chunk_id",
        (F.col("i") + 1).cast("int").alias("element_no"),
        (F.col("complete") & _well_formed(parse_element(F.col("eprint_xml")))).alias("well_formed"),
        "eprint_xml",
    )


def xml_field_extract(chunks: DataFrame) -> DataFrame:
    """Id, date and publication text of every well-formed element (entities decoded, not trimmed)."""
    scanned = xml_record_scan(chunks).where("well_formed")
    p = parse_element(F.col("eprint_xml"))
    return scanned.select("chunk_id", "element_no", p.alias("p")).select(
        "chunk_id", "element_no", "p.eprintid", "p.date", "p.publication"
    )


def xml_contributor_names(chunks: DataFrame) -> DataFrame:
    """One row per `contributors/item/name` of each well-formed element.

    `name_text` joins the texts of all the name's child elements, whatever their tags, in
    document order with `, `; it is '' when the name has no child element.
    """
    scanned = xml_record_scan(chunks).where("well_formed")
    items = F.from_xml(F.col("eprint_xml"), NAME_PARTS_SCHEMA, PARSE_OPTIONS)["contributors"]["item"]
    exploded = scanned.select(
        "chunk_id", "element_no", F.posexplode(F.filter(items, lambda x: x["name"].isNotNull())).alias("i", "it")
    )
    return exploded.select(
        "chunk_id",
        "element_no",
        (F.col("i") + 1).cast("int").alias("position"),
        F.concat_ws(", ", F.col("it.name.xs_any")).alias("name_text"),
    )


def read_export_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Chunks, one for each record, from whole XML export files; folders are read with all they hold.

    A record runs from its opening tag to the next closing tag.  If another record or the end of the file comes
    first, it stops there and is left without a closing tag, so it is rejected later and spoils neither its
    neighbours nor its file.  Text outside records is ignored.  `chunk_id` ascends in file order.

    Files are cut at `</eprint>` while they are read, so a large one is shared among tasks; one whose
    records carry a namespace prefix is read in one piece.  Whether the last record of a file was
    closed shows in the file's size.  That of a compressed file says nothing, so there a last record
    counts only if something follows it, as the root's closing tag does.
    """
    reader = spark.read.option("lineSep", RECORD_END).option("recursiveFileLookup", "true")
    records = F.regexp_extract_all(F.concat("value", F.lit(RECORD_END)), F.lit(RECORD_PATTERN), 0)
    found = reader.text(path).select(
        F.col("_metadata.file_path").alias("export_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        (F.octet_length("value") + len(RECORD_END)).alias("bytes"),
        F.posexplode_outer(records).alias("i", "xml"),
    )
    found = staged(found.select("*", F.monotonically_increasing_id().alias("row")), "export-records")

    splits = found.groupBy("export_file", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("row").alias("first"),
        F.max("row").alias("last"),
        F.sum(F.when(F.coalesce("i", F.lit(0)) == 0, F.col("bytes"))).alias("bytes"),
        F.max("size").alias("size"),
    )
    file = Window.partitionBy("export_file")
    before = Window.orderBy("export_file", "split").rowsBetween(Window.unboundedPreceding, -1)
    # a file that does not end with a closing tag is shorter than its texts and one tag for each
    unclosed = (F.sum("bytes").over(file) > F.col("size")) & (F.col("split") == F.max("split").over(file))
    splits = splits.select(
        "export_file",
        "split",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"),
        F.when(unclosed, F.col("last")).alias("unclosed"),
    )
    # one row for each 128 MB of input
    numbered = found.where("xml is not null").join(splits, ["export_file", "split"])
    without_end = F.expr(f"left(xml, length(xml) - {len(RECORD_END)})")
    open_ended = F.col("row").eqNullSafe(F.col("unclosed")) & F.col("xml").endswith(RECORD_END)
    return numbered.select(
        (F.col("row") + F.col("shift")).alias("chunk_id"),
        "export_file",
        F.lit(None).cast("bigint").alias("search_id"),
        "exported_at",
        F.when(open_ended, without_end).otherwise(F.col("xml")).alias("xml"),
    )


def _writable(value: Column, kind: DataType) -> Column:
    """`value` without the characters that XML forbids, in nested texts too."""
    if isinstance(kind, StringType):
        return F.translate(value, FORBIDDEN, "")
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _writable(x, kind.elementType))
    if isinstance(kind, StructType):
        fields = [_writable(value[f.name], f.dataType).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def writable(df: DataFrame) -> DataFrame:
    """`df` without the characters that XML forbids."""
    return df.select(*(_writable(df[f.name], f.dataType).alias(f.name) for f in df.schema))


def export_element() -> Column:
    """A catalogue record, given by its columns, as the text of one `<eprint>` element."""
    kinds = StructType.fromDDL(CATALOGUE_SCHEMA)
    record = F.struct(*(_writable(F.col(f.name), f.dataType).alias(f.name) for f in kinds))
    return F.to_xml(record, {"rowTag": "eprint", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})


DOCUMENT_START = '<?xml version="1.0" encoding="UTF-8"?>\n<eprints>'
DOCUMENT_END = "</eprints>"


def write_export(records: DataFrame, order: list[Column], path: str) -> None:
    """Write whole records, ordered by `order`, as one XML document, overwriting `path`.

    The document is a folder of text parts, so that many tasks write a large one; read in name order they form
    it.  Without records it holds the root element alone.
    """
    frame = records.sparkSession.createDataFrame([(0, DOCUMENT_START), (2, DOCUMENT_END)], "section int, value string")
    lines = records.select("*", F.lit(1).alias("section"), export_element().alias("value"))
    lines = lines.unionByName(frame, allowMissingColumns=True)
    order = [F.col("section").asc(), *order]
    lines.repartitionByRange(*order).sortWithinPartitions(*order).select("value").write.mode("overwrite").text(path)


def write_search_exports(searches: DataFrame, numbered: DataFrame, versions: DataFrame, out: str) -> None:
    """Write each search's records in order, as one XML document, to its `output_file` under `out`.

    `numbered` holds search_id, pos and the eprintid and lastmod of a row of `versions`.  A search that
    selects nothing gives a document without records.  Each document is a folder of text parts, so
    that a large one is written by many tasks; read in name order they form the document.  Searches
    that share an output file follow one another in it.  `..` and a leading `/` in file names are left
    out, so nothing is written outside `out`.  Raises FileExistsError rather than replace a document.
    """
    spark = searches.sparkSession
    named = F.regexp_replace("output_file", r"(^|/)[./]+", "$1")
    file = F.coalesce(F.when(named != "", named), F.concat(F.lit("search-"), "search_id", F.lit(".xml")))
    files = searches.dropDuplicates(["search_id"]).select("search_id", file.alias("file"))
    first, last = (
        F.struct(F.lit(pos).cast("bigint").alias("pos"), F.lit(text).alias("value"))
        for pos, text in ((0, DOCUMENT_START), (2**63 - 1, DOCUMENT_END))
    )
    elements = versions.select("eprintid", "lastmod", export_element().alias("value"))
    records = numbered.select("search_id", "pos", "eprintid", "lastmod").join(elements, ["eprintid", "lastmod"])
    lines = files.select("*", F.inline(F.array(first, last))).unionByName(
        records.join(files, "search_id").select("search_id", "file", "pos", "value")
    )
    order = ["file", "search_id", "pos"]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.select("file", "value").write.partitionBy("file").text(f"{out}/_parts")

    # Spark names the folders file=<escaped name>; only their names pass through here
    path = spark._jvm.org.apache.hadoop.fs.Path
    parts = path(f"{out}/_parts")
    fs = parts.getFileSystem(spark._jsc.hadoopConfiguration())
    for folder in fs.listStatus(parts):
        if folder.isDirectory():
            target = path(f"{out}/{unquote(folder.getPath().getName().removeprefix('file='))}")
            if fs.exists(target):
                raise FileExistsError(target.toString())
            fs.mkdirs(target.getParent())
            fs.rename(folder.getPath(), target)


def _person_list(block: Column) -> Column:
    items = F.coalesce(block["item"], F.array())
    people = F.transform(
        items,
        lambda x: F.struct(
            x["type"].alias("type"),
            F.when(
                x["name"].isNotNull(),
                F.struct(
                    x["name"]["family"].alias("family"),
                    x["name"]["given"].alias("given"),
                    F.lit(None).cast("string").alias("_VALUE"),
                ),
            ).alias("name"),
        ),
    )
    return F.when(block.isNotNull(), F.struct(people.alias("item")))


def _plain_list(block: Column) -> Column:
    return F.when(block.isNotNull(), F.struct(F.coalesce(block["item"], F.array()).alias("item")))


def landed_record(parsed: Column) -> list[Column]:
    """Catalogue columns of one parsed element.

    A missing list block is null; a present block without items is an empty
    list.  lastmod is read as `YYYY-MM-DD HH:MM:SS` (null when it is not).
    """
    lastmod = trim_controls(parsed["lastmod"])
    out = {name: parsed[name] for name in CATALOGUE_COLUMN_NAMES}
    # read without a zone, or a clock change in the session's zone would shift it
    out["lastmod"] = F.when(lastmod.rlike(LASTMOD_FORMAT), lastmod.try_cast("timestamp_ntz"))
    out["contributors"] = _person_list(parsed["contributors"])
    out["creators"] = _person_list(parsed["creators"])
    out["group_contributors"] = _plain_list(parsed["group_contributors"])
    out["artists"] = _plain_list(parsed["artists"])
    return [out[name].alias(name) for name in CATALOGUE_COLUMN_NAMES]


def land_chunks(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export chunks into landed records and rejected chunks.

    A chunk lands only when its whole text is one or more well-formed
    elements, each with a non-blank eprintid; otherwise the whole chunk is
    rejected with reason `malformed` or `missing_eprintid`.  Landed rows
    carry `chunk_id` plus the catalogue columns, one row per element, so a
    repeated chunk gives repeated rows.  Both outputs derive from one parse
    of each element; persist the input of this function (or write the two
    outputs in one job) when both are needed.
    """
    return land_chunks_from_scan(scan_chunks(chunks))


def land_chunks_from_scan(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`land_chunks` on the output of `scan_chunks` (persist it to share one parse)."""
    ok = ~F.col("malformed") & ~F.col("missing_id")
    landed = scanned.where(ok).select("chunk_id", "exported_at", F.posexplode("parsed").alias("element_index", "p"))
    landed = landed.select("chunk_id", "exported_at", "element_index", *landed_record(F.col("p")))
    rejects = scanned.where(~ok).select(
        "chunk_id",
        "export_file",
        "exported_at",
        "xml",
        F.when(F.col("malformed"), "malformed").otherwise("missing_eprintid").alias("reason"),
    )
    return landed, rejects


LANDED_COLUMNS = ["chunk_id", *CATALOGUE_COLUMN_NAMES]


def landed_records(chunks: DataFrame) -> DataFrame:
    """Landed records only: `chunk_id` plus the catalogue columns."""
    landed, _ = land_chunks(chunks)
    return landed.select(*LANDED_COLUMNS)


def reject_report(chunks: DataFrame) -> DataFrame:
    """Every chunk that cannot be landed, with the reason."""
    _, rejects = land_chunks(chunks)
    return rejects.select("chunk_id", "export_file", "exported_at", "reason")


def _write_records_xml(records: DataFrame, path: str) -> None:
    """One complete document for each partition: root `eprints`, row tag `eprint`, UTF-8, overwriting."""
    options = {"rootTag": "eprints", "rowTag": "eprint", "encoding": "UTF-8"}
    writable(records).write.mode("overwrite").options(**options).xml(path)


def write_normalised_xml(normalised: DataFrame, path: str) -> None:
    """Write normalised records as XML, each credit as a `credits/item` element, overwriting `path`."""
    credits = F.struct(F.col("credits").alias("item")).alias("credits")
    _write_records_xml(normalised.select("eprintid", "date", "publication", credits), path)


NORMALISED_READ_SCHEMA = (
    "eprintid STRING, date STRING, publication STRING, "
    "credits STRUCT<item: ARRAY<STRUCT<kind: STRING, name: STRING, role: STRING, family: STRING, given: STRING>>>"
)


def read_normalised_xml(spark, path: str) -> DataFrame:
    """Read normalised records written by `write_normalised_xml`."""
    df = (
        spark.read.option("rowTag", "eprint")
        .option("ignoreSurroundingSpaces", "false")
        .schema(NORMALISED_READ_SCHEMA)
        .xml(path)
    )
    return df.select(
        "eprintid", "date", "publication", F.coalesce(F.col("credits.item"), F.array()).alias("credits")
    )


def write_contributors_xml(normalised: DataFrame, path: str) -> None:
    """Write normalised records as XML in which each has one `contributors` block, overwriting `path`.

    An item holds its role as `type` and its `name`: `family` and `given` for people, plain text for groups and
    artists.
    """
    def named(credit: Column) -> Column:
        plain = F.when(~credit["kind"].isin("person", "creator"), credit["name"])
        name = F.struct(credit["family"].alias("family"), credit["given"].alias("given"), plain.alias("_VALUE"))
        return F.struct(credit["role"].alias("type"), name.alias("name"))

    block = F.struct(F.transform("credits", named).alias("item")).alias("contributors")
    _write_records_xml(normalised.select("eprintid", "date", "publication", block), path)


CONTRIBUTORS_SCHEMA = (
    "eprintid STRING, date STRING, publication STRING, contributors STRUCT<item: ARRAY<STRUCT<"
    "name: STRUCT<family: STRING, given: STRING, _VALUE: STRING>>>>, _corrupt_record STRING"
)


def read_contributors_xml(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Records with one `contributors` block, as `eprintid`, `date`, `publication` and the list `names`.

    A name with a `family` or `given` part reads `family, given`, any other one is its plain text.  Records that
    are damaged are left out.
    """
    def text(item: Column) -> Column:
        name = item["name"]
        parted = name["family"].isNotNull() | name["given"].isNotNull()
        return F.when(parted, person_name(name["family"], name["given"])).otherwise(name["_VALUE"])

    parsed = read_export_files(spark, path).select(F.from_xml("xml", CONTRIBUTORS_SCHEMA, PARSE_OPTIONS).alias("p"))
    records = parsed.where("p._corrupt_record is null").select("p.*")
    items = F.coalesce("contributors.item", F.array())
    return records.select("eprintid", "date", "publication", F.transform(items, text).alias("names"))
