"""Declared schemas of the raw inputs.

Reading with a declared schema avoids an inference pass over the data, keeps
codes such as postcodes as text (leading zeros stay) and gives every job the
same types whatever the file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Web-shop order headers: one row per export of an order.
ORDERS = T.StructType(
    [
        T.StructField("orderid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("campaignid", T.IntegerType()),
        T.StructField("orderdate", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("paymenttype", T.StringType()),
        T.StructField("totalprice", T.DoubleType()),
        T.StructField("numorderlines", T.IntegerType()),
        T.StructField("numunits", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

# Order lines as an untyped delimited scan gives them: text except the line id.
ORDER_LINES = T.StructType(
    [
        T.StructField("orderlineid", T.LongType()),
        T.StructField("orderid", T.StringType()),
        T.StructField("productid", T.StringType()),
        T.StructField("shipdate", T.StringType()),
        T.StructField("unitprice", T.StringType()),
        T.StructField("numunits", T.StringType()),
        T.StructField("totalprice", T.StringType()),
    ]
)

# Product list, all text.
PRODUCTS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ["productid", "productname", "productgroupcode", "productgroupname", "instockflag", "fullprice"]
    ]
)

# Marketing campaigns.
CAMPAIGNS = T.StructType(
    [
        T.StructField("campaignid", T.IntegerType()),
        T.StructField("campaignname", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("freeshippingflag", T.StringType()),
    ]
)

# Retail invoice lines from the daily exports.
INVOICE_LINES = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The eight address columns after the id, shared by the dump and its change feed.
ADDRESS_VALUES = [
    "numero_voie",
    "nom_voie",
    "code_postal",
    "nom_commune",
    "code_source_bano",
    "latitude",
    "longitude",
]

# National address dump, declared all-text so that postcodes keep leading zeros.
ADDRESSES = T.StructType([T.StructField(name, T.StringType()) for name in ["id_bano", *ADDRESS_VALUES]])
ADDRESS_COLUMNS = ADDRESSES.fieldNames()

# Change feed of the address dump.
ADDRESS_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("id_bano", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        *[T.StructField(name, T.StringType()) for name in ADDRESS_VALUES],
    ]
)

# Lines of plain text files.
TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# School marks table.
STUDENT_MARKS = T.StructType(
    [
        T.StructField("mark_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("mark", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

# Schemas of the tables in a tables folder, by table name.
TABLE_SCHEMAS = {
    "shop_orders": ORDERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "campaigns": CAMPAIGNS,
    "invoice_lines": INVOICE_LINES,
    "addresses": ADDRESSES,
    "address_changes": ADDRESS_CHANGES,
    "text_lines": TEXT_LINES,
    "student_marks": STUDENT_MARKS,
}
