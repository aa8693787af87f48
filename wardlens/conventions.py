"""Domain constants shared by the hospital's records and the reports. All strings are matched exactly."""

from datetime import date

# Snapshot date of the extracts and the default ``as_of``. Reports never read the system clock.
EXTRACT_DATE = date(2025, 6, 15)
FIRST_RECORDED_DAY = date(2023, 1, 1)

# By default, models train on data before this date and score data on or after it.
TRAINING_CUTOFF = date(2025, 1, 1)

# Appointment statuses.
COMPLETED = "Completed"
CANCELLED = "Cancelled"
NO_SHOW = "No-Show"

# Admission statuses.
ADMITTED = "Admitted"
DISCHARGED = "Discharged"

# Default filter values for reports on a single ward, lab test or invoice.
INTENSIVE_CARE = "ICU"
DEFAULT_TEST_CODE = "LT-102"
DEFAULT_INVOICE_ID = 123

# Entered at registration when a patient provides no phone number.
PLACEHOLDER_PHONE = "+999-0000-000000"

READMISSION_DAYS = 30
