"""Business constants of the vintage report.

Every value here is a default; functions that use one take it as an argument.
"""

from __future__ import annotations

# Delinquency bands: the days-past-due buckets counted as delinquent, matched
# character for character. The bands overlap on 31-90 days.
BAND_30_150 = "30-150"
BAND_8_90 = "8-90"
BAND_BUCKETS: dict[str, tuple[str, ...]] = {
    BAND_30_150: ("031-060", "061-090", "091-120", "121-150"),
    BAND_8_90: ("008-030", "031-060", "061-090"),
}
BANDS: tuple[str, ...] = (BAND_30_150, BAND_8_90)

# Every bucket a closing file may legitimately carry.
KNOWN_BUCKETS: tuple[str, ...] = (
    "000-000", "001-007", "008-030", "031-060", "061-090",
    "091-120", "121-150", "151-180", "181-360",
)

# Origination sources that count as the digital channel (case-sensitive).
DIGITAL_ORIGINS: tuple[str, ...] = ("Promotor Digital", "Chatbot")
CHANNEL_DIGITAL = "Digital"
CHANNEL_PHYSICAL = "Físico"

# Labels given to missing dimension values, as the report has always shown them.
MISSING_UNIT = "NAN"
MISSING_TEXT = "nan"

# Vintage geometry.
MAX_AGE = 24
AGES: tuple[int, ...] = tuple(range(MAX_AGE + 1))
WINDOW_COHORTS = 24
CURVE_COHORTS = 12
RANKING_AGE = 1
TOP_K = 10

# Units with their own risk report, and the band each is ranked on.
UNIT_BANDS: dict[str, str] = {"PR": BAND_30_150, "SOLIDAR": BAND_8_90}
PREFERRED_UNITS: tuple[str, ...] = ("PR", "SOLIDAR")

# Staff-payroll branch, left out of the PR ranking by default.
STAFF_BRANCH = "999.NOMINA EMPLEADOS"
DEFAULT_EXCLUSIONS: dict[str, tuple[str, ...]] = {"PR": (STAFF_BRANCH,)}

# Excel serial dates count days from this day; larger serials are out of range.
EXCEL_EPOCH = "1899-12-30"
EXCEL_SERIAL_MIN_EXCLUSIVE = 1000
EXCEL_SERIAL_MAX = 132320

# Raw snapshot columns, as delivered in the closing files.
RAW_COLUMNS: tuple[str, ...] = (
    "numero_credito", "uen", "nombre_sucursal", "origen", "mes_apertura",
    "fecha_cierre", "bucket", "saldo_capital_total", "archivo", "cargado_en",
)
# The columns enrichment cannot do without.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "uen", "nombre_sucursal", "origen", "mes_apertura", "fecha_cierre",
    "bucket", "saldo_capital_total",
)
# Headers a workbook's data sheet must carry.
WORKBOOK_SHEET = "cartera"
WORKBOOK_HEADERS: tuple[str, ...] = (
    "numero_credito", "uen", "nombre_sucursal", "origen", "mes_apertura",
    "fecha_cierre", "bucket", "saldo_capital_total",
)

# Money columns after cleaning, and sums of them.
AMOUNT_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(38,2)"
