"""Read landed XML reports: one record per report entry, under declared schemas.

A report file is one XML document whose root holds one `wd:Report_Entry` element per
record. Every leaf is read as text under an explicit schema (inference would turn the
ID '007' into 7), surrounding spaces are kept, and a repeating group declared as an array
reads a single item as a one-element array. The result has the same shape as the
landed report tables, so the flatteners in `rollbook.sources.reports` apply unchanged.

An entry that cannot be parsed never costs its neighbours: the readers return all others, and
`damaged` lists it. Files are parsed by one task each. Documents that arrive as text in a table
(`document_entries`) are cut into entries first, so they share files and spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ROW_TAG = "wd:Report_Entry"
# Marker no report text contains, so that empty elements read as '' rather than null.
NULL_MARKER = "\u0000"


def _s(name: str) -> StructField:
    return StructField(name, StringType())


def _nested(name: str) -> StructField:
    """An element with an optional child instance, descriptor attribute and own text."""
    return StructField(name, StructType([_s("wd:Instance"), _s("_wd:Descriptor"), _s("_VALUE")]))


def _instance(name: str) -> StructField:
    return StructField(name, StructType([_s("wd:Instance")]))


def _descriptor(name: str) -> StructField:
    return StructField(name, StructType([_s("_wd:Descriptor")]))


ROSTER_SCHEMA = StructType([
    _s("wd:Report_Date"), _s("wd:Status"), _s("wd:Emp_ID"), _nested("wd:Worker"), _s("wd:Last_Name"),
    _s("wd:First_Name"), _s("wd:Company"), _nested("wd:Location"), _s("wd:Title"), _nested("wd:Worker_Type"),
    _nested("wd:Time_Type"), _s("wd:Hire_Date"), _s("wd:Term_Date"), _s("wd:Original_Hire"),
])

LEAVE_SCHEMA = StructType([
    StructField("wd:Worker_group", StructType([
        _s("wd:Emp_ID"), _instance("wd:Company"), _s("wd:Hire_Date"), _instance("wd:location"),
        _instance("wd:Manager"), _s("wd:businessTitle")])),
    _instance("wd:Worker"), _s("wd:Last_Day_of_Work"), _s("wd:First_Day"), _s("wd:Estimated_Last_Day"),
    _s("wd:Actual_Last_Day"), _s("wd:Total_Days"), _s("wd:Units_Requested"), _instance("wd:Unit_of_Time"),
])

TIME_OFF_SCHEMA = StructType([
    _descriptor("wd:Worker"), _s("wd:Worker_Status"), _s("wd:Employee_ID"), _s("wd:Hire_Date"),
    _s("wd:termination_date"), _descriptor("wd:Job_Profile"), _descriptor("wd:Company"),
    _descriptor("wd:location"),
    StructField("wd:Time_Off_Completed_Details_group", ArrayType(StructType([
        _s("wd:date"), _descriptor("wd:Time_Off_Type_for_Time_Off_Entry"), _s("wd:Total_Units")]))),
    _s("wd:Sum_of_Hours"),
])

CORRUPT = "_corrupt_record"
OPTIONS = {"ignoreSurroundingSpaces": "false", "nullValue": NULL_MARKER, "columnNameOfCorruptRecord": CORRUPT}
# One entry: up to its end tag, the next entry's start or the end of the text.
ENTRY = rf"(?s)<{ROW_TAG}[ >].*?(</{ROW_TAG}>|(?=<{ROW_TAG}[ >])|\z)"

SCHEMAS = {"roster": ROSTER_SCHEMA, "leaves": LEAVE_SCHEMA, "time_off": TIME_OFF_SCHEMA}


def _file_entries(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Parsed and damaged entries of every XML file under `path`, with `_file` and `_landed`."""
    schema = StructType([*SCHEMAS[report].fields, _s(CORRUPT)])
    # The newer parser gives up a whole file at its first damaged entry.
    raw = (spark.read.format("xml").schema(schema).options(basePath=path, rowTag=ROW_TAG, useLegacyXMLParser="true", **OPTIONS).load(path))
    name, landed = F.regexp_extract("_metadata.file_path", r"([^/]+)$", 1), F.col("_metadata.file_modification_time")
    return raw.select("*", (F.col("source_file").cast("string") if "source_file" in raw.columns else name).alias("_file"),
                      (F.col("landed_at").cast("timestamp") if "landed_at" in raw.columns else landed).alias("_landed"))


def read_xml_entries(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Raw report entries of every XML file under `path`, with source_file and landed_at.

    Both come from folders named `source_file=<name>/landed_at=<time>` where files are laid out
    so; otherwise they are the file's own name and modification time. Damaged entries are left
    out, see `staged_xml_reports`.
    """
    return readable(_file_entries(spark, path, report), report)


def staged_xml_reports(spark: SparkSession, root: str, staging: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Parse the files in `root` (roster/, leaves/, time_off/) once, into `staging`.

    Returns the readable entries by report, and the damaged ones of all reports: `report`,
    `source_file` and `entry`, the text.
    """
    parsed = {}
    for report in SCHEMAS:
        _file_entries(spark, f"{root}/{report}", report).write.parquet(f"{staging}/{report}")
        parsed[report] = spark.read.parquet(f"{staging}/{report}")
    return ({report: readable(entries, report) for report, entries in parsed.items()},
            reduce(DataFrame.union, [damaged(entries, report) for report, entries in parsed.items()]))


def document_entries(documents: DataFrame, report: str) -> DataFrame:
    """Parsed and damaged entries of XML documents held as text in `xml`, beside `source_file` and `landed_at`.

    A document may break off, and a file may be spread over several documents.
    """
    schema = StructType([*SCHEMAS[report].fields, _s(CORRUPT)])
    entries = documents.select("source_file", "landed_at", F.explode(F.regexp_extract_all("xml", F.lit(ENTRY), F.lit(0))).alias("entry"))
    parsed = entries.select(F.col("source_file").alias("_file"), F.col("landed_at").alias("_landed"), F.from_xml("entry", schema, OPTIONS).alias("parsed"))
    return parsed.select("_file", "_landed", "parsed.*")


def damaged(entries: DataFrame, report: str) -> DataFrame:
    """`report`, `source_file` and text of the damaged ones of parsed entries."""
    return entries.where(_c(CORRUPT).isNotNull()).select(F.lit(report).alias("report"), F.col("_file").alias("source_file"), _c(CORRUPT).alias("entry"))


def readable(entries: DataFrame, report: str) -> DataFrame:
    """The readable ones of parsed entries, in the shape of the landed report table."""
    shape = {"roster": _roster_shape, "leaves": _leave_shape, "time_off": _time_off_shape}[report]
    return shape(entries.where(_c(CORRUPT).isNull()))


def _c(name: str):
    return F.col(f"`{name}`")


def _nested_shape(name: str):
    return F.struct(_c(name)["wd:Instance"].alias("instance"), _c(name)["_wd:Descriptor"].alias("descriptor"),
                    _c(name)["_VALUE"].alias("text"))


def _roster_shape(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("_file").alias("source_file"), F.col("_landed").alias("landed_at"),
        _c("wd:Report_Date").alias("report_date"), _c("wd:Status").alias("worker_status"),
        _c("wd:Emp_ID").alias("emp_id"), _nested_shape("wd:Worker").alias("worker"),
        _c("wd:Last_Name").alias("last_name"), _c("wd:First_Name").alias("first_name"),
        _c("wd:Company").alias("company"), _nested_shape("wd:Location").alias("location"),
        _c("wd:Title").alias("title"), _nested_shape("wd:Worker_Type").alias("worker_type"),
        _nested_shape("wd:Time_Type").alias("time_type"), _c("wd:Hire_Date").alias("hire_date"),
        _c("wd:Term_Date").alias("term_date"), _c("wd:Original_Hire").alias("original_hire"))


def _leave_shape(raw: DataFrame) -> DataFrame:
    g = _c("wd:Worker_group")
    group = F.struct(
        g["wd:Emp_ID"].alias("emp_id"), F.struct(g["wd:Company"]["wd:Instance"].alias("instance")).alias("company"),
        g["wd:Hire_Date"].alias("hire_date"),
        F.struct(g["wd:location"]["wd:Instance"].alias("instance")).alias("location"),
        F.struct(g["wd:Manager"]["wd:Instance"].alias("instance")).alias("manager"),
        g["wd:businessTitle"].alias("business_title"))
    return raw.select(
        F.col("_file").alias("source_file"), F.col("_landed").alias("landed_at"), group.alias("worker_group"),
        F.struct(_c("wd:Worker")["wd:Instance"].alias("instance")).alias("worker"),
        _c("wd:Last_Day_of_Work").alias("last_day_of_work"), _c("wd:First_Day").alias("first_day"),
        _c("wd:Estimated_Last_Day").alias("estimated_last_day"), _c("wd:Actual_Last_Day").alias("actual_last_day"),
        _c("wd:Total_Days").alias("total_days"), _c("wd:Units_Requested").alias("units_requested"),
        F.struct(_c("wd:Unit_of_Time")["wd:Instance"].alias("instance")).alias("unit_of_time"))


def _time_off_shape(raw: DataFrame) -> DataFrame:
    details = F.transform(_c("wd:Time_Off_Completed_Details_group"), lambda d: F.struct(
        d["wd:date"].alias("date"),
        F.struct(d["wd:Time_Off_Type_for_Time_Off_Entry"]["_wd:Descriptor"].alias("descriptor")).alias("time_off_type"),
        d["wd:Total_Units"].alias("total_units")))

    def desc(name):
        return F.struct(_c(name)["_wd:Descriptor"].alias("descriptor"))

    return raw.select(
        F.col("_file").alias("source_file"), F.col("_landed").alias("landed_at"), desc("wd:Worker").alias("worker"),
        _c("wd:Worker_Status").alias("worker_status"), _c("wd:Employee_ID").alias("employee_id"),
        _c("wd:Hire_Date").alias("hire_date"), _c("wd:termination_date").alias("termination_date"),
        desc("wd:Job_Profile").alias("job_profile"), desc("wd:Company").alias("company"),
        desc("wd:location").alias("location"), details.alias("details"), _c("wd:Sum_of_Hours").alias("sum_of_hours"))


def report_counts(roster: DataFrame, leaves: DataFrame, time_off: DataFrame) -> DataFrame:
    """Flattened rows per report, employee and company, from the three flattened reports."""
    parts = [roster.select(F.lit("roster").alias("report"), "emp_id", "company"),
             leaves.select(F.lit("leaves").alias("report"), "emp_id", "company"),
             time_off.select(F.lit("time_off").alias("report"), "emp_id", "company")]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("report", "emp_id", "company").agg(F.count(F.lit(1)).alias("rows"))
