"""Paged catalog listings: cut each listing at its end or first failed page, flatten records.

A listing is a sequence of saved pages ``{<key>: [...], continuationToken}``
numbered from 0. Its records are the arrays of pages 0..t, t being the first
page without a token, unless a page before that is missing, failed or not a
JSON object with the array; then the listing stops before that page and is
marked incomplete.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tenantkit.functions.shipping import ship_by_value

# The array key of a listing page per listing kind; other kinds use "value".
ARRAY_KEYS = {"domains": "domains"}
DEFAULT_ARRAY_KEY = "value"


def _array_key(kind):
    expr = F.lit(DEFAULT_ARRAY_KEY)
    for k, key in ARRAY_KEYS.items():
        expr = F.when(kind == k, F.lit(key)).otherwise(expr)
    return expr


def _page_array(body, kind):
    """The page's record array as JSON text, or null when the body is not one whole JSON object holding one."""
    arr = F.lit(None).cast("string")
    keys = {DEFAULT_ARRAY_KEY, *ARRAY_KEYS.values()}
    for key in sorted(keys):
        # Text that looks like an array is told from an array by its type.
        is_array = F.from_json(body, f"`{key}` array<string>")[key].isNotNull()
        arr = F.when(_array_key(kind) == key, F.when(is_array, F.get_json_object(body, f"$.{key}"))).otherwise(arr)
    # The parsers stop after the first value, so the body must also fit as an element and as a member.
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    is_object = F.coalesce(F.ltrim(body).startswith("{") & alone, F.lit(False))
    return F.when(is_object & F.json_array_length(arr).isNotNull(), arr)


def _version():
    return F.xxhash64("kind", "ok", "body").alias("version")


def _page_facts(listing_pages: DataFrame) -> DataFrame:
    """For each page what decides where its listing ends, without its body; of repeated pages one counts."""
    arr = F.when(F.col("ok") & F.col("body").isNotNull(), _page_array(F.col("body"), F.col("kind")))
    facts = listing_pages.select(
        "listing_id",
        "page_no",
        F.struct(
            _version(),
            "kind",
            arr.isNotNull().alias("valid"),
            F.coalesce(F.json_array_length(arr), F.lit(0)).alias("n"),
            F.get_json_object("body", "$.continuationToken").isNull().alias("tokenless"),
        ).alias("page"),
    )
    pages = facts.groupBy("listing_id", "page_no").agg(F.min("page").alias("page")).select("listing_id", "page_no", "page.*")
    w = Window.partitionBy("listing_id").orderBy("page_no")
    before = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return pages.withColumns({"pos": F.row_number().over(w) - 1, "offset": F.coalesce(before, F.lit(0))})


def listing_summary(listing_pages: DataFrame) -> DataFrame:
    """Per listing: its first tokenless page, first failed page, first missing page and last page."""
    return _summary(_page_facts(listing_pages))


def _summary(pages: DataFrame) -> DataFrame:
    return pages.groupBy("listing_id").agg(
        F.first("kind").alias("kind"),
        F.min(F.when(F.col("valid") & F.col("tokenless"), F.col("page_no"))).alias("last_page"),
        F.min(F.when(~F.col("valid"), F.col("page_no"))).alias("bad_page"),
        F.min(F.when(F.col("page_no") != F.col("pos"), F.col("pos"))).alias("gap_page"),
        F.max("page_no").alias("max_page"),
    )


def ingest_catalog_listings(listing_pages: DataFrame) -> DataFrame:
    """One row per record of every listing, numbered across its taken pages."""
    pages = _page_facts(listing_pages)
    summary = _summary(pages)
    stop = F.least(
        F.coalesce(F.col("bad_page"), F.lit(1 << 30)),
        F.coalesce(F.col("gap_page"), F.col("max_page") + 1),
    )
    summary = summary.select(
        "listing_id",
        "kind",
        F.least(F.coalesce(F.col("last_page") + 1, stop), stop).alias("end_page"),
        F.coalesce(F.col("last_page") < stop, F.lit(False)).alias("complete"),
    )
    ends = summary.select("listing_id", "end_page", "complete", F.col("kind").alias("listing_kind"))
    taken = pages.join(ends, "listing_id").where(F.col("page_no") < F.col("end_page"))
    page = ["listing_id", "page_no", "version"]
    bodies = listing_pages.select("listing_id", "page_no", _version(), "kind", "body").dropDuplicates(page)
    records = bodies.join(taken.select(*page, "offset", "complete", "listing_kind"), page).select(
        "listing_id",
        F.col("listing_kind").alias("kind"),
        "offset",
        "complete",
        F.posexplode(F.from_json(_page_array(F.col("body"), F.col("kind")), ArrayType(StringType()))).alias("i", "record"),
    )
    taken_records = records.select("listing_id", "kind", (F.col("offset") + F.col("i")).cast("bigint").alias("ord"), "record", "complete")
    failed_first = summary.where(F.col("end_page") <= 0).select(
        "listing_id",
        "kind",
        F.lit(None).cast("bigint").alias("ord"),
        F.lit(None).cast("string").alias("record"),
        F.lit(False).alias("complete"),
    )
    return taken_records.unionByName(failed_first)


_FLAT = ArrayType(StructType([StructField("column", StringType()), StructField("value", StringType())]))


def _flatten_one(text):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return []
    leaves = {}

    def walk(obj, prefix):
        for key, value in obj.items():
            name = f"{prefix}_{key}" if prefix else key
            if isinstance(value, dict):
                walk(value, name)
            else:
                leaves.pop(name, None)
                leaves[name] = value

    walk(doc, "")
    return [
        {"column": k, "value": None if v is None else json.dumps(v, ensure_ascii=False)} for k, v in leaves.items()
    ]


def _flatten_series(texts: pd.Series) -> pd.Series:
    return texts.map(_flatten_one)


def leaves_of(record: Column) -> Column:
    """A record's flattened leaves as an array of (column, value), each name once."""
    return pandas_udf(_flatten_series, _FLAT)(record)


def flatten_records(records: DataFrame) -> DataFrame:
    """Long table (listing_id, ord, column, value) of every record's flattened leaves.

    Nested object keys join their parent's with '_'; arrays and scalars are
    leaves and stay whole; an empty object yields nothing; a later leaf wins a
    name clash. Values are JSON text, null for JSON null. Key order matters
    for clashes, so the walk runs per record in a vectorised Python helper.
    """
    return records.where(F.col("record").isNotNull()).select(
        "listing_id", "ord", F.explode(leaves_of(F.col("record"))).alias("leaf")
    ).select("listing_id", "ord", "leaf.column", "leaf.value")


# Declared record schemas of the listing kinds, as the service lists them.
LISTING_SCHEMAS = {
    "capacities": "id string, displayName string, sku string, region string, state string",
    "connections": (
        "id string, displayName string, connectivityType string, "
        "connectionDetails struct<type: string, path: string>, privacyLevel string, "
        "credentialDetails struct<credentialType: string, singleSignOnType: string, "
        "connectionEncryption: string, skipTestConnection: boolean>, gatewayId string, "
        "allowConnectionUsageInGateway boolean, tags array<string>, extensions string"
    ),
    "domains": "id string, displayName string, description string, contributorsScope string, parentDomainId string",
    "gateways": (
        "id string, displayName string, type string, publicKey struct<exponent: string, modulus: string>, "
        "version string, numberOfMemberGateways bigint, loadBalancingSetting string, "
        "allowCloudConnectionRefresh boolean, allowCustomConnectors boolean"
    ),
}


def typed_records(records: DataFrame, kind: str) -> DataFrame:
    """The records of one listing kind parsed with its declared schema, beside listing_id and ord.

    Fields the schema does not name are left out; nested objects of unknown
    shape are kept as JSON text.
    """
    schema = LISTING_SCHEMAS[kind]
    rows = records.where((F.col("kind") == kind) & F.col("record").isNotNull())
    return rows.select("listing_id", "ord", "complete", F.from_json("record", schema).alias("r")).select(
        "listing_id", "ord", "complete", "r.*"
    )


ship_by_value(__name__)
