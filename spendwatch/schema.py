"""Data contract of the card-transaction tables.

Column names, category values and alert labels are the data contract of the
feed and of the stored table, so they keep the feed's Spanish spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed columns every delivered file must carry, in declared order.
REQUIRED_COLUMNS = [
    "id_transaccion",
    "id_cliente",
    "fecha_hora",
    "monto_usd",
    "tipo_comercio",
    "estado_transaccion",
]

# Optional feed column carried through cleaning; the stored table lacks it.
CHANNEL = "canal"

# Category values exactly as the stored table spells them.
DOMESTIC = "nacional"
INTERNATIONAL = "internacional"
MERCHANT_TYPES = [DOMESTIC, INTERNATIONAL]

APPROVED = "aprobada"
REJECTED = "rechazada"
PENDING = "pendiente"
STATUSES = [APPROVED, REJECTED, PENDING]

# Rule 3: an international amount strictly above this many USD is unusual.
UNUSUAL_AMOUNT_USD = 1500
# Rule 2: value given to a missing amount on a rejected transaction.
REJECTED_FILL_AMOUNT = 0.0
# Spend-jump rule: current amount at least this many times the previous one.
JUMP_FACTOR = 5
# Decimals kept on the reported ratio.
RATIO_DECIMALS = 2

# Alert labels of the spend-jump report.
CRITICAL_ALERT = "ALERTA CRITICA: monto inusual + salto brusco"
ORDINARY_ALERT = "ALERTA: salto brusco detectado"

# Amount texts the feed uses for a missing value.
MISSING_AMOUNT_TOKENS = ["NaN", "nan", "NA", "N/A", "n/a", "null", "NULL", "None"]

# Largest stored amount is below 10^10 (NUMERIC(12,2)).
MONEY_TYPE = "decimal(12,2)"
RATIO_TYPE = "decimal(15,2)"

KEY = "id_transaccion"
CUSTOMER = "id_cliente"
TIME = "fecha_hora"
AMOUNT = "monto_usd"
MERCHANT = "tipo_comercio"
STATUS = "estado_transaccion"
FLAG = "es_monto_inusual"
FEED_FILE = "feed_file"
LINE_NO = "line_no"

# Stored transactions: one row per transaction; the storage does not enforce
# the NOT NULL / unique / domain rules, so loads check them (see plans.load).
STORED_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType(), False),
        T.StructField(CUSTOMER, T.StringType(), False),
        T.StructField(TIME, T.TimestampType(), False),
        T.StructField(AMOUNT, T.DecimalType(12, 2), True),
        T.StructField(MERCHANT, T.StringType(), True),
        T.StructField(STATUS, T.StringType(), True),
        T.StructField(FLAG, T.BooleanType(), False),
    ]
)
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]

# Cleaned feed rows, as written by the cleaning job and read by the loader.
CLEAN_COLUMNS = [KEY, CUSTOMER, TIME, AMOUNT, MERCHANT, STATUS, CHANNEL, FLAG]
CLEAN_WITH_SOURCE = CLEAN_COLUMNS + [FEED_FILE, LINE_NO]

# Typed feed rows as read from the delivered files.
SCAN_COLUMNS = [KEY, CUSTOMER, TIME, AMOUNT, MERCHANT, STATUS, CHANNEL, FEED_FILE, LINE_NO]

ALERT_COLUMNS = [
    CUSTOMER,
    KEY,
    TIME,
    "monto_anterior",
    "monto_actual",
    "ratio_vs_anterior",
    FLAG,
    "nivel_alerta",
]
