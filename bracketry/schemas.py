"""Declared schemas of the catalogue tables.

Every field is declared nullable; "not null" and "unique" are enforced by data
checks (see ``operators.keys``), because ``DataFrame.to(schema)`` refuses to
place a nullable column into a non-nullable field.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 4)
FACTOR = T.DecimalType(6, 4)
LIST_PRICE = T.DecimalType(12, 4)
TOTAL = T.DecimalType(20, 2)


def _fields(*spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


PRODUCT = _fields(
    ("product_code", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("base_price", MONEY),
    ("tax_bracket_id", T.IntegerType()),
    ("tax_amount", MONEY),
    ("final_price", MONEY),
)

PRODUCT_COLUMNS = [f.name for f in PRODUCT.fields]
DERIVED_COLUMNS = ["tax_bracket_id", "tax_amount", "final_price"]
PRICING_COLUMNS = [
    "product_code", "product_name", "base_price",
    "tax_bracket_id", "tax_amount", "final_price",
]

# The shape of an insert: the first four product columns.
PRODUCT_SEED = T.StructType(PRODUCT.fields[:4])

TAX_BRACKET = _fields(
    ("tax_bracket_id", T.IntegerType()),
    ("bracket_name", T.StringType()),
    ("min_price", MONEY),
    ("max_price", MONEY),
    ("tax_rate", RATE),
)

PRICE_ACTION = _fields(
    ("action_id", T.LongType()),
    ("category", T.StringType()),
    ("factor", FACTOR),
    ("issued_at", T.TimestampType()),
    ("note", T.StringType()),
)

CHANGE_LOG = _fields(
    ("seq", T.LongType()),
    ("product_code", T.StringType()),
    ("op", T.StringType()),
    ("origin", T.StringType()),
    ("sets_name", T.BooleanType()),
    ("sets_price", T.BooleanType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("base_price", MONEY),
    ("changed_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
)

CHANGE_LOG_COLUMNS = [f.name for f in CHANGE_LOG.fields]

PRICE_LIST = _fields(
    ("list_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("product_code", T.StringType()),
    ("base_price", LIST_PRICE),
    ("submitted_at", T.TimestampType()),
)

PRODUCT_FEED = _fields(
    ("submission_id", T.LongType()),
    ("product_code", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("base_price", MONEY),
    ("channel", T.StringType()),
    ("submitted_at", T.TimestampType()),
)

FEED_COLUMNS = [f.name for f in PRODUCT_FEED.fields]

TABLES = {
    "product": PRODUCT,
    "product_prior": PRODUCT,
    "tax_bracket": TAX_BRACKET,
    "price_action": PRICE_ACTION,
    "change_log": CHANGE_LOG,
    "price_list": PRICE_LIST,
    "product_feed": PRODUCT_FEED,
}
