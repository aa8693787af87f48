"""Schemas for the 13 declared tables (types, length limits and keys) and their source extracts."""

from dataclasses import dataclass

ID = "bigint"
INT = "int"
TEXT = "string"
DATE = "date"
TIME = "timestamp_ntz"
PRICE = "decimal(10,2)"
AMOUNT = "decimal(12,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points; ``parent`` is the table a foreign key references."""

    name: str
    type: str
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table schema. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def limited_fields(self) -> list[Field]:
        return [field for field in self.fields if field.max_length]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _table(name: str, *fields: Field) -> Table:
    return Table(name, fields)


DEPARTMENT = _table(
    "department",
    Field("dept_id", ID),
    Field("name", TEXT, 100),
    Field("floor", TEXT, 10),
    Field("phone_ext", TEXT, 10),
)
DOCTOR = _table(
    "doctor",
    Field("doctor_id", ID),
    Field("first_name", TEXT, 50),
    Field("last_name", TEXT, 50),
    Field("dept_id", ID, parent="department"),
    Field("specialization", TEXT, 100),
    Field("phone", TEXT, 20),
    Field("email", TEXT, 150),
    Field("hire_date", DATE),
)
PATIENT = _table(
    "patient",
    Field("patient_id", ID),
    Field("first_name", TEXT, 50),
    Field("last_name", TEXT, 50),
    Field("gender", TEXT, 10),
    Field("dob", DATE),
    Field("phone", TEXT, 20),
    Field("email", TEXT, 150),
    Field("address", TEXT, 255),
    Field("blood_group", TEXT, 10),
    Field("primary_insurance", TEXT, 100),
)
ROOM = _table(
    "room",
    Field("room_id", ID),
    Field("room_number", TEXT, 20),
    Field("ward", TEXT, 50),
    Field("bed_count", INT),
    Field("daily_charge", PRICE),
)
APPOINTMENT = _table(
    "appointment",
    Field("appointment_id", ID),
    Field("patient_id", ID, parent="patient"),
    Field("doctor_id", ID, parent="doctor"),
    Field("appt_datetime", TIME),
    Field("reason", TEXT, 255),
    Field("status", TEXT, 50),
    Field("created_at", TIME),
)
ADMISSION = _table(
    "admission",
    Field("admission_id", ID),
    Field("patient_id", ID, parent="patient"),
    Field("admit_date", TIME),
    Field("discharge_date", TIME),
    Field("doctor_id", ID, parent="doctor"),
    Field("room_id", ID, parent="room"),
    Field("admit_reason", TEXT, 255),
    Field("status", TEXT, 50),
)
TREATMENT = _table(
    "treatment",
    Field("treatment_id", ID),
    Field("admission_id", ID, parent="admission"),
    Field("appointment_id", ID, parent="appointment"),
    Field("treatment_code", TEXT, 20),
    Field("description", TEXT, 255),
    Field("unit_cost", PRICE),
    Field("performed_on", TIME),
)
MEDICATION = _table(
    "medication",
    Field("med_id", ID),
    Field("name", TEXT, 150),
    Field("form", TEXT, 50),
    Field("strength", TEXT, 50),
    Field("unit_price", PRICE),
)
PRESCRIPTION = _table(
    "prescription",
    Field("prescription_id", ID),
    Field("patient_id", ID, parent="patient"),
    Field("doctor_id", ID, parent="doctor"),
    Field("med_id", ID, parent="medication"),
    Field("dosage", TEXT, 100),
    Field("freq", TEXT, 100),
    Field("start_date", DATE),
    Field("end_date", DATE),
    Field("notes", TEXT, 255),
)
LAB_TEST = _table(
    "lab_test",
    Field("lab_test_id", ID),
    Field("test_code", TEXT, 30),
    Field("name", TEXT, 150),
    Field("normal_range", TEXT, 100),
    Field("cost", PRICE),
)
LAB_RESULT = _table(
    "lab_result",
    Field("lab_result_id", ID),
    Field("patient_id", ID, parent="patient"),
    Field("lab_test_id", ID, parent="lab_test"),
    Field("ordered_by", ID, parent="doctor"),
    Field("sample_taken", TIME),
    Field("result_value", TEXT, 100),
    Field("units", TEXT, 50),
    Field("result_date", TIME),
)
INVOICE = _table(
    "invoice",
    Field("invoice_id", ID),
    Field("patient_id", ID, parent="patient"),
    Field("invoice_date", DATE),
    Field("total_amount", AMOUNT),
    Field("paid_amount", AMOUNT),
    Field("status", TEXT, 50),
)
INVOICE_LINE = _table(
    "invoice_line",
    Field("invoice_line_id", ID),
    Field("invoice_id", ID, parent="invoice"),
    Field("item_desc", TEXT, 255),
    Field("quantity", INT),
    Field("unit_price", PRICE),
)

# Dependency order: parent tables come before their children.
TABLE_SCHEMAS = {
    table.name: table
    for table in (
        DEPARTMENT,
        DOCTOR,
        PATIENT,
        ROOM,
        APPOINTMENT,
        ADMISSION,
        TREATMENT,
        MEDICATION,
        PRESCRIPTION,
        LAB_TEST,
        LAB_RESULT,
        INVOICE,
        INVOICE_LINE,
    )
}

# The three catalogue tables share one extract, with ``kind`` holding each row's table name.
MASTER_LIST = _table(
    "master_list",
    Field("entry_id", ID),
    Field("kind", TEXT),
    Field("entry_name", TEXT),
    Field("dept_floor", TEXT),
    Field("phone_ext", TEXT),
    Field("test_code", TEXT),
    Field("normal_range", TEXT),
    Field("test_cost", PRICE),
    Field("med_form", TEXT),
    Field("strength", TEXT),
    Field("unit_price", PRICE),
)

# The master list's source columns for each catalogue table, in that table's column order.
CATALOGUE_COLUMNS = {
    "department": ("entry_id", "entry_name", "dept_floor", "phone_ext"),
    "medication": ("entry_id", "entry_name", "med_form", "strength", "unit_price"),
    "lab_test": ("entry_id", "test_code", "entry_name", "normal_range", "test_cost"),
}

CHANGE_FEED = _table(
    "change_feed",
    Field("change_id", ID),
    Field("target_table", TEXT),
    Field("op", TEXT),
    Field("changed_at", TIME),
    Field("row_values", "array<string>"),
)

REGISTRATION_FEED = _table(
    "registration_feed",
    Field("change_id", ID),
    Field("op", TEXT),
    Field("changed_at", TIME),
    Field("patient_id", ID),
    Field("first_name", TEXT),
    Field("last_name", TEXT),
    Field("dob", DATE),
    Field("phone", TEXT),
    Field("email", TEXT),
)

# The event-time column of each table that reports filter by period. Jobs partition these tables by month.
EVENT_TIME_COLUMNS = {"appointment": "appt_datetime", "admission": "admit_date"}

# The ten tables that have their own extract. Only these can be modified by the change feed.
CDC_TABLES = {
    name: table
    for name, table in TABLE_SCHEMAS.items()
    if name not in CATALOGUE_COLUMNS
}

EXTRACTS = {
    table.name: table
    for table in (MASTER_LIST, *CDC_TABLES.values(), CHANGE_FEED, REGISTRATION_FEED)
}
