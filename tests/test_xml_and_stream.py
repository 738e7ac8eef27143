"""Landed XML reports read under declared schemas, and the restartable time-off stream."""

import datetime as dt
import os
import tempfile

import pytest

import builders
from rollbook.sources import reports, xml_reports

D = dt.date

# Made-up report documents.
TIME_OFF_TWO_ENTRIES = """<?xml version="1.0" encoding="UTF-8"?>
<wd:Report_Data xmlns:wd="urn:example:reports">
<wd:Report_Entry>
  <wd:Worker wd:Descriptor="Ana Pérez"/>
  <wd:Worker_Status>Active</wd:Worker_Status>
  <wd:Employee_ID>0000000007</wd:Employee_ID>
  <wd:Hire_Date>2019-08-01-07:00</wd:Hire_Date>
  <wd:Job_Profile wd:Descriptor="Teacher"/>
  <wd:Company wd:Descriptor="A"/>
  <wd:location wd:Descriptor="North Campus"/>
  <wd:Time_Off_Completed_Details_group>
    <wd:date>2023-09-05-07:00</wd:date>
    <wd:Time_Off_Type_for_Time_Off_Entry wd:Descriptor="Sick"/>
    <wd:Total_Units>8</wd:Total_Units>
  </wd:Time_Off_Completed_Details_group>
  <wd:Time_Off_Completed_Details_group>
    <wd:date>2023-09-06</wd:date>
    <wd:Time_Off_Type_for_Time_Off_Entry wd:Descriptor="Sick"/>
    <wd:Total_Units>-4</wd:Total_Units>
  </wd:Time_Off_Completed_Details_group>
  <wd:Sum_of_Hours>4</wd:Sum_of_Hours>
</wd:Report_Entry>
<wd:Report_Entry>
  <wd:Worker wd:Descriptor="Bo Lin"/>
  <wd:Employee_ID>0000000008</wd:Employee_ID>
  <wd:Company wd:Descriptor="A"/>
  <wd:Time_Off_Completed_Details_group>
    <wd:date>2023-09-07</wd:date>
    <wd:Time_Off_Type_for_Time_Off_Entry wd:Descriptor="Vacation"/>
    <wd:Total_Units>8</wd:Total_Units>
  </wd:Time_Off_Completed_Details_group>
  <wd:Sum_of_Hours>8</wd:Sum_of_Hours>
</wd:Report_Entry>
</wd:Report_Data>
"""

ROSTER_ONE_ENTRY = """<?xml version="1.0" encoding="UTF-8"?>
<wd:Report_Data xmlns:wd="urn:example:reports">
<wd:Report_Entry>
  <wd:Report_Date>2023-09-04-07:00</wd:Report_Date>
  <wd:Status>Active</wd:Status>
  <wd:Emp_ID>0000000007</wd:Emp_ID>
  <wd:Worker wd:Descriptor="Ana Pérez"><wd:Instance>Ana Pérez</wd:Instance></wd:Worker>
  <wd:Company>A</wd:Company>
  <wd:Location wd:Descriptor="North Campus"/>
  <wd:Title>Teacher &amp; Coach</wd:Title>
  <wd:Worker_Type>Regular</wd:Worker_Type>
  <wd:Hire_Date>2019-08-01</wd:Hire_Date>
  <wd:Term_Date></wd:Term_Date>
  <wd:Original_Hire>2019-08-01T00:00:00.000-07:00</wd:Original_Hire>
</wd:Report_Entry>
</wd:Report_Data>
"""

LEAVE_ONE_ENTRY = """<?xml version="1.0" encoding="UTF-8"?>
<wd:Report_Data xmlns:wd="urn:example:reports">
<wd:Report_Entry>
  <wd:Worker_group>
    <wd:Emp_ID>0000000007</wd:Emp_ID>
    <wd:Company><wd:Instance>A</wd:Instance></wd:Company>
  </wd:Worker_group>
  <wd:First_Day>2023-10-02-07:00</wd:First_Day>
  <wd:Actual_Last_Day>2023-10-06-07:00</wd:Actual_Last_Day>
</wd:Report_Entry>
</wd:Report_Data>
"""


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="rollbook-test-run-")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_time_off_xml_flattens_like_the_table(spark, folder):
    _write(f"{folder}/time_off/time_off_2023-09.xml", TIME_OFF_TWO_ENTRIES)
    entries = xml_reports.read_xml_entries(spark, f"{folder}/time_off", "time_off")
    rows = sorted((r["emp_id"], r["time_off_date"], r["total_units"], r["location"])
                  for r in reports.explode_time_off(entries).collect())
    assert rows == [("0000000007", D(2023, 9, 5), 8.0, "North Campus"),
                    ("0000000007", D(2023, 9, 6), -4.0, "North Campus"),
                    ("0000000008", D(2023, 9, 7), 8.0, None)]
    assert {r["source_file"] for r in entries.collect()} == {"time_off_2023-09.xml"}


def test_one_entry_roster_file_reads_as_one_row(spark, folder):
    _write(f"{folder}/roster/roster.xml", ROSTER_ONE_ENTRY)
    rows = reports.flatten_roster(xml_reports.read_xml_entries(spark, f"{folder}/roster", "roster")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["emp_id"], r["worker"], r["location"], r["title"], r["employee_type"], r["term_date"],
            r["original_hire"]) == ("0000000007", "Ana Pérez", "North Campus", "Teacher & Coach", "Regular",
                                    None, D(2019, 8, 1))


def _land(spark, entries, landing, name):
    entries.write.mode("append").parquet(f"{landing}/source_file={name}")
